from llm_helpers import prose, table
from linecraft.llm import repeats


def test_passages_are_cut_and_clean_texts_stay(spark):
    passage = "É " + prose(55, seed=1)
    line = prose(12, seed=2)
    texts = [prose(200, seed=10) + " " + passage + " " + prose(100, seed=11),
             prose(100, seed=12),
             "ß " + prose(150, seed=13) + ". " + passage.upper() + ". " + prose(80, seed=14),
             prose(40, seed=15) + "\n" + line + "\n" + prose(40, seed=16),
             line + ".\n" + prose(50, seed=17),
             "all rights reserved\n" + prose(30, seed=18), "all rights reserved\n" + prose(30, seed=19)]
    docs = table(spark, texts)
    found = repeats.repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {2, 4, 6}
    cut = texts[2][rows[2].start:rows[2].end]
    assert rows[2].kept_doc_id == 0 and cut in passage.upper() and rows[2].words >= 35
    assert (rows[4].start, rows[4].end, rows[4].kept_doc_id) == (0, len(line), 3)
    left = {r.doc_id: r.text for r in repeats.without_passages(docs, found).collect()}
    assert all(left[i] == texts[i] for i in (0, 1, 3, 5))
    assert left[2] == texts[2].replace(cut, "") and left[4] == texts[4][len(line):]
    # A short line goes as well if it is a copy as a whole.
    assert left[6] == texts[6][len("all rights reserved"):]


def test_odd_rows(spark, odd):
    found = repeats.repeated_passages(odd)
    # Of the two equal short texts, the first stays.
    assert [tuple(r) for r in found.collect()] == [(4, 0, 14, 3, 3)]
    left = repeats.without_passages(odd, found)
    assert left.columns == odd.columns and left.count() == odd.count()
    assert [(r.doc_id, r.text) for r in left.exceptAll(odd).collect()] == [(4, "")]
    assert repeats.repeated_passages(odd.limit(0)).count() == 0


def test_repeats_inside_a_text_keep_the_first(spark):
    line = prose(20, seed=3)
    rows = repeats.repeated_passages(table(spark, [f"{line}\n{line}\n{line}"])).collect()
    assert [(r.start, r.end) for r in rows] == [(len(line) + 1, 3 * len(line) + 2)]


def test_units_cover_all_words():
    text = "Ünit one two three, " * 30 + "\n\nlast"
    for _, start, end, words, _ in repeats.units(text):
        assert sum(words) == 121 and start[0] == 0 and end[-1] == len(text) and (start[1:] >= end[:-1]).all()
