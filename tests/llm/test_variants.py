import random
import re
from collections import Counter

from llm_helpers import ODD, table
from linecraft.llm import variants


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if within_one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_all_pairs_of_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(500)} | {"ÀÉ×÷ÿß", "aaaaaa", "aaaaaaa", "aaaaaaaa"}
    texts = ODD + [" ".join([w.upper()] * rng.choice([1, 2, 3, 18, 90, 450])) + "-İ" for w in sorted(words)] * 2
    found = {tuple(r) for r in variants.spelling_variants(table(spark, texts)).collect()}
    expected = plain_variants(texts)
    assert found == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_empty_table(spark):
    assert variants.spelling_variants(table(spark, ["x"]).limit(0)).count() == 0


def test_common_endings_leave_few_pairs(spark):
    # Made-up words that share a chunk but not the letters around an edit.
    words = ["".join(chr(97 + i // 26 ** k % 26) for k in range(4)) + "ation" for i in range(0, 26 ** 4, 97)]
    keys = variants._keys(spark.createDataFrame([(w, 5) for w in words], "word string, n bigint"), 0)
    assert keys.groupBy("key").count().agg({"count": "max"}).first()[0] <= 26 ** variants.PIECE / 20
