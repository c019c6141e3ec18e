import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm_helpers import ODD, prose, table
from linecraft.llm import alignment, jobs

TEXTS = [*ODD, "<|endoftext|> and <s> are plain text here", "x▁y", "trailing  ", "  leading", "a\n\n b,\r\n c.d, e.\tf . g",
         "naïve café, 漢字 and 😀😀 end.", "It's John's; 3.14,15", "\n", " ", "ends with a mark.", "same text here twice"]


@pytest.fixture(scope="module")
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER)]


def plain_alignment(texts, paths):
    """Each whole text tokenized at once; tokens are linked byte by byte."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    alphabet, rows, held = alignment.byte_alphabet(), [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        tokens = []
        for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in a.id_to_token(i))),
                           (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                            else b.id_to_piece(i).replace("▁", " ").encode())) if text else ():
            parts = [spell(i) for i in ids]
            # For each byte the number of its token.
            tokens.append((ids, parts, [k for k, p in enumerate(parts) for _ in p]))
        if not tokens or any(b"".join(parts) != whole for _, parts, _ in tokens):
            rows.append(None)
            continue
        (ids_a, _, of_a), (ids_b, _, of_b) = tokens
        links = sorted(set(zip(of_a, of_b)))
        cuts = [i for i in range(len(whole) + 1) if i in (0, len(whole)) or (of_a[i - 1] != of_a[i] and of_b[i - 1] != of_b[i])]
        groups = [",".join(str(ids_a[k]) for k in range(of_a[x], of_a[y - 1] + 1)) + "|"
                  + ",".join(str(ids_b[k]) for k in range(of_b[x], of_b[y - 1] + 1)) for x, y in zip(cuts, cuts[1:])]
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        held.update(set(pairs))
        rows.append((len(ids_a), len(ids_b), len(groups), pairs, ";".join(groups)))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(held[p] == best[p[0]] for p in r[3]), sum(held[p] for p in r[3]),
             hashlib.sha256(r[4].encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("common", [1 << 20, 50])
def test_equals_whole_texts_aligned_byte_by_byte(spark, paths, out_dir, monkeypatch, common):
    texts = TEXTS + [prose(300, seed=i, size=400) for i in range(10)]
    monkeypatch.setattr(alignment, "COMMON", common)
    table(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in jobs.aligned_tokenizers(spark, out_dir).collect()}
    expected = plain_alignment(texts, paths)
    assert found == dict(enumerate(expected))


def test_small_memory_and_empty_table(spark, paths, monkeypatch):
    tool = alignment.Aligner(*paths)
    monkeypatch.setattr(alignment, "REMEMBERED", 10)
    tool.learn({" some", " longer", " parts"})
    tool.learn({" some", " other"})
    assert set(tool.known) == {" some", " other"}
    empty = alignment.aligned_tokens(table(spark, ["x"]).limit(0), *paths)
    assert alignment.link_agreement(empty).count() == 0 and empty.filter(F.col("row") > 0).count() == 0
