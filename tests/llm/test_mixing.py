import re

from llm_helpers import table
from linecraft.llm import mixing


def shares(sizes, weights, most=3):
    """Targets by sharing again and again what sources cannot take."""
    left, target, open_ = sum(sizes.values()), {}, set(sizes)
    while open_:
        w = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / w >= most * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / w for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_targets_and_words_taken(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(600)]
    names = ["a" if i % 3 else ["b", "c", None, "d"][i // 3 % 4] for i in range(600)]
    docs = table(spark, texts, sources=names)
    weights = spark.createDataFrame([("a", 1), ("b", 2), ("c", 9), (None, 1)], "source string, weight int")
    rows = mixing.mix(docs, weights).collect()
    sizes = {s: sum(len(t.split()) for t, n in zip(texts, names) if n == s) for s in set(names)}
    expected = shares(sizes, {"a": 1, "b": 2, "c": 9, None: 1, "d": 1})
    assert len(rows) == 600
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(abs(r.target - expected[source]) < 1e-6 for r in own)
        assert abs(sum(r.size * r.copies for r in own) - expected[source]) <= 20
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7), weights).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_texts_are_read_once(spark, odd):
    """The result comes from the stored sizes, not from the texts again."""
    assert "text" not in mixing.mix(odd)._jdf.queryExecution().optimizedPlan().toString()


def test_mixed_rows_keep_their_columns(spark, odd):
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    copies = {r.doc_id: r.copies for r in mixing.mix(odd).collect()}
    taken = [r.doc_id for r in mixed.collect()]
    assert all(taken.count(i) == n * (2 if i == 8 else 1) for i, n in copies.items())
    assert mixing.mixed_documents(odd.limit(0)).count() == 0
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for r, t in
               ((r, {d.doc_id: d.text for d in odd.collect()}[r.doc_id]) for r in mixing.mix(odd).collect()))
