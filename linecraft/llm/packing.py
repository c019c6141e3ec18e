"""Packing documents into fixed-length training sequences.

Every document becomes token ids plus an end id.  Sequences are filled to the
last position: documents are cut only where no sequence has room for them.
Among the sequences with room, a document goes to the one with the lowest
cost so far, where a piece of ``n`` tokens costs ``n + attention_cost * n**2``
(the feed-forward work grows with the tokens, attention with their square),
so sequences of a batch take about equally long to train on.

Documents are packed in pools of some million tokens inside the task that
tokenizes them.  Nothing is shuffled, memory is bounded by the pool and the
longest document, and the end of a task leaves no padding either: what does
not fill a whole sequence goes to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import heapq
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linecraft.llm.alignment import byte_alphabet
from linecraft.session import ship_package

#: Words whose ids a worker remembers, and words without final marks that it has had tokenized.
#: Either cache starts anew when it is full.
CACHED_WORDS = 340_000
CONTROLS = re.compile(r"[\x1c-\x1f\x85]")
#: A text without these changes by nothing but the case of its letters before it is cut.  Names of special
#: tokens, which start like this, are only such in lower case.
KEEPS_CASE = re.compile(r"[^\x00-\xff]|<\|")
#: Final marks that are apart from the letter or digit before them.
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
#: Words of these letters are one piece to the tokenizer and change by nothing but their case.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SYMBOLS = {byte: symbol for symbol, byte in byte_alphabet().items()}
#: How the tokenizer's vocabulary spells the letters outside ASCII.
SPELLED = {c: "".join(_SYMBOLS[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in order.  Final marks after a letter or digit are apart
    from it, and letters are lower-cased first; both spare the tokenizer words that it has already seen.  Words of
    Latin letters alone go straight to its vocabulary.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenized: dict[str, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(MARKS)
        if stem != word and stem and stem[-1].lower().isalnum():
            ids = (self.tokenized.get(stem) or self[stem]) + self[word[len(stem):]]
        elif LETTERS.fullmatch(word):
            lower = word.lower()
            ids = self.tokenized.get(lower)
            if ids is None:
                if len(self.tokenized) >= CACHED_WORDS:
                    self.tokenized.clear()
                ids = self.tokenized[lower] = pack_ids([t.id for t in self.tokenizer.model.tokenize(lower.translate(SPELLED))])
        else:
            ids = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not KEEPS_CASE.search(text):
            text = text.lower()
        # str.split() also cuts at these control characters, which are tokens.
        words = re.split(r"[ \t\r\n]+", text.strip(" \t\r\n")) if CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, filter(None, words)))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, WordIds] = {}


def encoder(tokenizer_path: str) -> WordIds:
    """The worker's encoder for a tokenizer file, made once per process."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordIds(tokenizer_path)
    return _encoders[tokenizer_path]


def sequence_lengths(tokens: int, max_tokens: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens`` without padding: full
    ones, then powers of two for the rest."""
    rest = tokens % max_tokens
    return [max_tokens] * (tokens // max_tokens) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], max_tokens: int, attention_cost: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths: ``(document, start, length, sequence,
    offset)`` per piece.  The longest piece left goes to the cheapest sequence
    with room for it; if none has room, it fills the emptiest one and its rest
    waits for its turn."""
    free = np.array(sequence_lengths(sum(lengths), max_tokens), np.int64)
    size, cost = free.copy(), np.zeros(len(free))
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths)]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, doc, start = heapq.heappop(waiting)
        n = -n
        room = np.flatnonzero(free >= n)
        if len(room):
            at = int(room[np.argmin(cost[room])])
        else:
            at = int(np.argmax(free))
            rest = n - int(free[at])
            n -= rest
            heapq.heappush(waiting, (-rest, doc, start + n))
        pieces.append((doc, start, n, at, int(size[at] - free[at])))
        free[at] -= n
        cost[at] += n + attention_cost * n * n
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 2,
                   attention_cost: float = 1 / 4096, pool_tokens: int = 1 << 21) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most
    ``max_tokens`` tokens (a power of two): one row per piece with ``doc_id``,
    ``start`` (ids of its document before it), ``token_ids`` (unsigned 32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.

    A null or empty text is a document of its end id alone.  Repeated rows are
    packed once each.  An empty table gives no rows.  The tokenizer file must
    be one that separates words at white space and lower-cases them, readable
    at the same path on every worker.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    ship_package(docs.sparkSession)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("token_ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    end = pack_ids([end_id])

    def pack(batches):
        ids_of = encoder(tokenizer_path)
        first = TaskContext.get().partitionId() << 40
        pool, tokens, id_type = [], 0, None

        def emit():
            nonlocal first
            placed = balance([len(ids) // 4 for _, ids in pool], max_tokens, attention_cost)
            columns = ([pool[d][0] for d, *_ in placed], [s for _, s, *_ in placed],
                       [pool[d][1][4 * s:4 * (s + n)] for d, s, n, *_ in placed],
                       [len(pool[d][1]) // 4 for d, *_ in placed],
                       [first + q for *_, q, _ in placed], [o for *_, o in placed])
            types = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            first += 1 + max(q for *_, q, _ in placed)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = ids_of.encode(text.as_py() or "") + end
                pool.append((doc_id.as_py(), ids))
                tokens += len(ids) // 4
                if tokens >= pool_tokens:
                    yield emit()
                    pool, tokens = [], 0
        if pool:
            yield emit()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
