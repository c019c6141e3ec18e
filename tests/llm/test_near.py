import random

import pyarrow as pa

from llm_helpers import prose, table
from linecraft.llm import near
from linecraft.llm.words import PLAIN, shingles, word_hashes
from linecraft.operators.components import connected_components


def edited(text, share, rng):
    """The text with a share of its words replaced, dropped or doubled."""
    out = []
    for w in text.split():
        out += rng.choice([["new" + w], [], [w, w]]) if rng.random() < share else [w]
    return " ".join(out)


def test_groups_of_edited_copies(spark):
    rng = random.Random(1)
    texts, group = [], []
    for g in range(60):
        text = prose(rng.choice([30, 120, 700]), seed=g)
        passage = prose(60, seed=999)
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts.append(edited(text, 0.03, rng).upper().replace(" ", ", ", 3))
            group.append(g)
        # A document that only shares a passage is no near duplicate.
        texts.append(prose(300, seed=1000 + g) + " " + passage + " " + prose(300, seed=2000 + g))
        group.append(1000 + g)
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    first = {g: group.index(g) for g in set(group)}
    assert classes == {i: first[g] for i, g in enumerate(group)}


def test_one_document_of_each_group_stays(spark, odd):
    kept = near.one_of_each(odd)
    assert kept.columns == odd.columns
    # The texts without words are copies, and so are the rows that repeat a text.
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 7, 8]
    assert near.near_duplicates(odd.limit(0)).count() == 0


def test_rows_with_missing_or_repeated_ids(spark):
    a, b, c, d = (prose(60, seed=s) for s in range(4))
    docs = spark.createDataFrame([(5, a), (5, b), (3, a), (None, c), (None, c), (None, b), (None, d)], "doc_id bigint, text string")
    kept = sorted((tuple(r) for r in near.one_of_each(docs).collect()), key=str)
    assert kept == sorted([(3, a), (5, b), (None, c), (None, d)], key=str)
    classes = sorted((tuple(r) for r in near.near_duplicates(docs).collect()), key=str)
    assert classes == sorted([(5, 3), (3, 3), (5, 5), (None, 5), (None, None), (None, None), (None, None)], key=str)


def test_copies_made_mostly_of_a_common_passage(spark):
    passage = prose(100, seed=50)
    # Pages that hold the passage among other words, the first and shortest of them included, are no copies.
    texts = [prose(15, seed=60 + i) + " " + passage + " " + prose(15, seed=200 + i) for i in range(100)]
    texts += [" ".join(passage.split()[:86])]
    texts += [prose(4, seed=400 + i) + " " + passage + " " + prose(4, seed=500 + i) for i in range(2)]
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    assert classes[101] == classes[102]


def words(text):
    return next(word_hashes([text], PLAIN))


def test_aligned_share_follows_the_edits():
    text = prose(1000)
    parts = text.split()
    assert near.aligned_share(words(text), words(text), 0.8) == 1
    assert near.aligned_share(words(text), words(" ".join(parts[:900])), 0.8) == 0.9
    assert near.aligned_share(words(text), words(" ".join(parts[:700])), 0.8) == 0
    middle = " ".join(parts[:450] + ["x"] * 100 + parts[550:])
    assert near.aligned_share(words(text), words(middle), 0.8) == 0.9
    assert near.aligned_share(words(text), words(" ".join(parts[500:] + parts[:500])), 0.8) < 0.8
    assert near.aligned_share(words("one two"), words("One, two!"), 0.8) == 1


def test_sketch_does_not_depend_on_blocks(monkeypatch):
    text = words(prose(3000))
    whole = near.order_sketch(text)
    monkeypatch.setattr(near, "BLOCK", 100)
    assert (near.order_sketch(text) == whole).all()
    assert len(near.order_sketch(text[:0])) == 0 and len(near.order_sketch(text[:1])) == near.ENTRIES


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 199)] + [(500, 500 + i) for i in range(1, 300)] + [(900, 900), (5, 5), (None, 3)]
    links = [(b, a) if a and rng.random() < 0.5 else (a, b) for a, b in links]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(200)} | {i: 500 for i in range(500, 800)} | {900: 900}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_equal_those_of_all_pairs(spark):
    """Of all pairs of texts with a shingle similarity of 0.8 or more, at least
    nine in ten share a class, common passages or not."""
    rng = random.Random(8)
    passage, texts = prose(100, seed=50), []
    for i in range(120):
        own = rng.choice([3, 5, 8, 12, 20, 40])
        part = " ".join(passage.split()[:rng.choice([60, 86, 95, 100])])
        texts.append(prose(own, seed=600 + i) + " " + part + " " + prose(rng.choice([0, own]), seed=800 + i))
        text = prose(rng.choice([40, 200]), seed=1000 + i)
        texts += [text, edited(text, rng.choice([0.01, 0.02, 0.04]), rng)]
    sets = [set(shingles(words(t), near.SHINGLE).tolist()) for t in texts]
    close = [(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    assert len(close) > 300
    assert sum(classes[i] == classes[j] for i, j in close) >= 0.9 * len(close)


def test_pairs_grow_with_the_documents(spark, monkeypatch):
    """Pages that share a passage but are no copies are compared with leaders only."""
    compared, linked = [], near._linked
    monkeypatch.setattr(near, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    passage = prose(100, seed=50)
    texts = [prose(20, seed=60 + i) + " " + passage + " " + prose(20, seed=2000 + i) for i in range(400)]
    near.near_duplicates(table(spark, texts)).collect()
    assert sum(compared) < 40 * len(texts)


def test_every_pair_of_a_common_entry_is_compared(spark, monkeypatch):
    """A pair that no leader is close to is found among many holders of an entry, within a group and between two."""
    texts = [prose(100, seed=i) for i in range(30)]
    texts[29] = " ".join(texts[28].split()[:95])
    counts = [(i, len(t.split()), 7, 30) for i, t in enumerate(texts)]
    shared = spark.createDataFrame(counts, "row bigint, size int, entry bigint, holders bigint")
    sketched = spark.createDataFrame([(i, bytearray((words(t) >> 56).astype("uint8").tobytes())) for i, t in enumerate(texts)],
                                     "row bigint, words binary")
    classes = spark.createDataFrame([(i, i) for i in range(30)], "node bigint, component bigint")
    none = spark.createDataFrame([], "a bigint, b bigint")
    for group in (1000, 4):
        monkeypatch.setattr(near, "GROUP", group)
        found = near._connected_further(shared, classes, none, sketched, 0.8)
        assert {r.node: r.component for r in found.collect()} == {i: min(i, 28) for i in range(30)}


def test_pages_of_the_same_words_are_not_paired(spark, monkeypatch):
    """Pages that share a sentence and all their words, in another order, are no reason to pair them all."""
    compared, linked = [], near._linked
    monkeypatch.setattr(near, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    rng, common, own = random.Random(5), prose(60, seed=50), prose(60, seed=51).split()
    texts = [common + " " + " ".join(rng.sample(own, len(own))) for _ in range(200)]
    texts.append(" ".join(texts[150].split()[:-9]))
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    assert classes == {i: i for i in range(200)} | {200: 150}
    assert sum(compared) < 10 * len(texts)


def links_between(texts, entries, entry):
    """Links among texts with these entries, each in a class of its own."""
    short = [(words(t) >> 56).astype("uint8").tobytes() for t in texts]
    members = pa.array([{"component": i, "row": i, "group": 0, "entries": e, "words": w} for i, (e, w) in enumerate(zip(entries, short))])
    return list(near._links_between(members, entry, True, 0.8, near._Merged()))


def test_pages_that_share_three_quarters_are_not_aligned(monkeypatch):
    """Their equal shingles are many, but cover too few words together."""
    aligned, share = [], near.aligned_share
    monkeypatch.setattr(near, "aligned_share", lambda *pair: aligned.append(pair) or share(*pair))
    rng, common, own = random.Random(5), prose(75, seed=50), prose(25, seed=51).split()
    texts = [common + " " + " ".join(rng.sample(own, len(own))) for _ in range(20)]
    texts.append(" ".join(texts[7].split()[:-3]))
    assert links_between(texts, [[7]] * 21, 7) == [(7, 20)]
    assert len(aligned) == 1


def test_pairs_are_compared_for_their_least_entry():
    text = prose(50)
    # The first two also share a lesser entry, for which they are compared elsewhere.
    assert links_between([text] * 2, [[7, -3], [-3, 7]], -3) == [(0, 1)]
    assert links_between([text] * 4, [[7, -3], [-3, 7], [7], [9, 7]], 7) == [(0, 2), (0, 3), (1, 2)]
