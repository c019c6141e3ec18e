"""Aligning the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE (a ``tokenizers`` file), the other a
SentencePiece model with byte fallback.  Both report where their tokens stand in
a text.  These spans are the cuts of all-ASCII text.  Where characters have
several bytes, tokens may end inside a character, which no span tells, so there
the bytes that the tokens stand for give the cuts.  Tokens are linked if their
bytes overlap, and grouped between the places where both tokenizers cut.

No token runs on from a word into the white space or the final mark after it, so
texts are cut there and a worker aligns each distinct part once.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.words import small_batches
from linecraft.session import ship_package, stored

#: Before spaces and line feeds that a word follows, and before a full stop or comma that ends a word.
PARTS = re.compile(r"(?<=\S)(?=[ \n]+\S)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,](?:\s|$))")
#: Characters of text whose alignment a worker remembers.
REMEMBERED = 6_000_000
#: Links whose counts go to every task, the most frequent ones.
COMMON = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes for those from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Alignments of parts of texts, remembered up to a bound."""

    def __init__(self, byte_bpe_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_bpe_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        alphabet = byte_alphabet()
        # Added tokens need not be spelled in the byte alphabet; they are never made from plain text.
        self.a_bytes = [bytes(alphabet.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(r"[^▁]▁|[^\n]\n|[A-Za-zÀ-ÖØ-öø-ÿ][.,]", p) for p in pieces):
            raise ValueError("the SentencePiece model joins words with what follows them")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.known: dict[str, tuple | None] = {}
        self.size = 0

    def learn(self, parts: set[str]) -> None:
        """Align the parts that are not known yet."""
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = [p for p in parts if p not in self.known]
        if not new:
            return
        self.size += sum(map(len, new))
        # The second tokenizer puts a space before its input.  Parts that have none of their own
        # get a letter to stand there, whose token is left out.
        inner = [p[0] != " " for p in new]
        pieces = self.b.encode(["a" + p if i else p[1:] for p, i in zip(new, inner)], return_type="proto", num_threads=1)
        for part, a, b, i in zip(new, self.a.encode_batch(new, add_special_tokens=False), pieces, inner):
            spans = [(p.id, p.end) for p in b.pieces][i:]
            self.known[part] = self.align(part, a, [x for x, _ in spans], [end + 1 - 2 * i for _, end in spans])

    def align(self, part: str, a, b_ids: list[int], b_ends: list[int]) -> tuple | None:
        """Number of tokens of both, of groups, the groups as text and the links
        as pairs of 32-bit ids; None if the tokens do not spell the part."""
        text, a_ids = part.encode(), a.ids
        a_bytes, b_bytes = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_bytes) != text or b"".join(b_bytes) != text:
            return None
        if len(text) == len(part):
            a_ends = [end for _, end in a.offsets]
        else:
            a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        # Written as they come: a comma after a token whose group goes on.
        groups, a_text, b_text, links, i, j, n = "", "", "", [], 0, 0, 0
        for _ in range(len(a_ids) + len(b_ids)):
            x, y, a_end, b_end = a_ids[i], b_ids[j], a_ends[i], b_ends[j]
            links += x, y
            if a_end < b_end:
                a_text += f"{x},"
                i += 1
            elif b_end < a_end:
                b_text += f"{y},"
                j += 1
            else:
                groups += f"{a_text}{x}|{b_text}{y};"
                a_text = b_text = ""
                i, j, n = i + 1, j + 1, n + 1
                if i == len(a_ids):
                    break
        return len(a_ids), len(b_ids), n, groups, array("i", links).tobytes()


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(*paths: str) -> Aligner:
    """The worker's aligner for two tokenizer files, made once per process."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def aligned_tokens(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """The tokens of each text of ``docs`` (``doc_id``, ``text``) by both
    tokenizers, a space before the text: ``doc_id``, ``row`` (a number of its own
    for each row), ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (the ids of
    both between common cuts, as ``a1,a2|b1;a3|b2,b3``), ``n_links``, and each
    distinct link once: ``link_a``, ``link_b`` (ids) and ``link_times``.

    Texts that are null, empty or not spelled by their tokens (as when one
    tokenizer changes characters) have no tokens, no groups and no links.  Special
    tokens' names inside texts are plain text.  The files must be readable at the
    same path on every worker.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches):
        tool = aligner(byte_bpe_path, piece_path)
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, 200):
            cut = [PARTS.split(" " + t) if t else [] for t in batch.column("text").to_pylist()]
            tool.learn({p for parts in cut for p in parts})
            counts, groups, links = np.zeros((4, len(cut)), np.int64), [], []
            for i, parts in enumerate(cut):
                found = [tool.known[p] for p in parts]
                if not found or None in found:
                    found = []
                a, b, n, written, pairs = zip(*found) if found else ((),) * 5
                counts[:, i] = sum(a), sum(b), sum(n), sum(a) + sum(b) - sum(n)
                groups.append("".join(written)[:-1])
                links.append(np.unique(np.frombuffer(b"".join(pairs), np.int32).reshape(-1, 2).astype(np.int64) @ [1 << 32, 1],
                                       return_counts=True))
            starts = pa.array(np.append(0, np.cumsum([len(x) for x, _ in links])), pa.int32())
            codes, times = (np.concatenate(x) for x in zip(*links))
            lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (codes >> 32, codes & 0xFFFFFFFF, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(row + np.arange(len(cut))), *map(pa.array, counts), pa.array(groups, pa.string()), *lists],
                ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b", "link_times"])
            row += len(cut)

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "link_a array<int>, link_b array<int>, link_times array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned`` (see ``aligned_tokens``) each pair of
    tokens is linked: ``a``, ``b``, ``n``."""
    links = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("link"))
    return links.groupBy(F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def link_agreement(aligned: DataFrame) -> DataFrame:
    """How usual the links of each row of ``aligned`` are: ``row``, ``n_best``
    (links to the token that most rows link the first tokenizer's token to, ties
    included) and ``count_sum`` (over all links, the rows that have the same).

    The most frequent links, at most ``COMMON``, are counted where the rows are
    read; the others are joined.  ``aligned`` is read twice and should be stored.
    """
    counts = stored(link_counts(aligned), "links")
    # At most COMMON links have at least this count.
    usual = -(-counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // COMMON)
    # One row for each token of the first tokenizer, so its vocabulary bounds it.
    best = counts.groupBy("a").agg(F.max("n").alias("best")).toArrow()
    most = np.zeros(max(best.column("a").to_pylist(), default=0) + 1, np.int64)
    most[best.column("a").to_numpy()] = best.column("best").to_numpy()
    common = counts.filter(F.col("n") >= usual).toArrow()
    codes = common.column("a").to_numpy().astype(np.int64) << 32 | common.column("b").to_numpy()
    order = np.argsort(codes)
    codes, n = np.append(codes[order], np.iinfo(np.int64).max), np.append(common.column("n").to_numpy()[order], 0)
    names = ["row", "link", "times", "most", "n_best", "count_sum"]

    def count(batches):
        """For each row its sums over the common links, and a row for each other link."""
        for batch in batches:
            sizes = batch.column("link_a").value_lengths().to_numpy()
            a, b, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("link_a", "link_b", "link_times"))
            link = a << 32 | b
            at = np.searchsorted(codes, link)
            known = codes[at] == link
            seen = n[at] * known
            ends = np.append(0, np.cumsum(sizes))
            add = lambda x: pa.array(np.diff(np.append(0, np.cumsum(x))[ends]))
            nothing = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), nothing, nothing, nothing,
                                              add(times * (known & (seen == most[a]))), add(times * seen)], names)
            rare = [x[~known] for x in (np.repeat(batch.column("row").to_numpy(), sizes), link, times, most[a])]
            nothing = pa.nulls(len(rare[0]), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(pa.array, rare), nothing, nothing], names)

    parts = aligned.select("row", "link_a", "link_b", "link_times").mapInArrow(count, ", ".join(f"{c} bigint" for c in names))
    rare = counts.filter(F.col("n") < usual).select((F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")).alias("counted"), "n")
    # The key of a row's own sums joins no link, and spreads such rows over the tasks.
    joined = parts.join(rare, F.coalesce("link", -F.abs(F.hash("row").cast("bigint")) - 1) == F.col("counted"), "left")
    return joined.groupBy("row").agg(
        F.sum(F.coalesce("n_best", F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0))).alias("n_best"),
        F.sum(F.coalesce("count_sum", F.col("times") * F.col("n"))).alias("count_sum"))
