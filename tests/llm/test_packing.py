import os
import random

import pytest


from linecraft.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def tokenized(text):
    from tokenizers import Tokenizer
    return packing.pack_ids([*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2])


@needs_tokenizer
def test_ids_are_those_of_the_tokenizer():
    rng = random.Random(2)
    from tokenizers import Tokenizer
    plain, ours = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    chars = "abcXYZ.,!'éÉ ñΣσİıß1²ⅷ٣́ \xa0漢😀<|>st\t\n\r-_\x1c\x85"
    texts = ["".join(rng.choice(chars) for _ in range(40)) for _ in range(3000)]
    for text in [*texts, "it's I'M we're <|endoftext|> a.<|startoftext|>b"]:
        assert ours.encode(text) == packing.pack_ids(plain.encode(text, add_special_tokens=False).ids), text


@needs_tokenizer
def test_known_words_spare_the_tokenizer():
    from tokenizers import Tokenizer
    plain, ours = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    ids = lambda text: packing.pack_ids(plain.encode(text, add_special_tokens=False).ids)
    rng, chars = random.Random(3), "aBsTd.,!'éÉß ßµªº²1\xa0\xad<|>-_#*(\n\x1c\x85"
    texts = ["".join(rng.choice(chars) for _ in range(40)) for _ in range(3000)]
    for text in [*texts, "a<|ENDOFTEXT|> <|endoftext|>, <|endoftext|", "J\u030c T\u0308. E\u0301", "it's' IT'S, 's. d'"]:
        assert ours.encode(text) == ids(text), text
    ours.encode("über été , ### !!")
    ours.tokenizer = None
    assert ours.encode("Über, ÜBER### Été!! über") == ids("Über, ÜBER### Été!! über")


def test_balance_fills_every_sequence():
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randint(1, rng.choice([5, 70, 300])) for _ in range(rng.randint(1, 60))]
        pieces = packing.balance(lengths, 64, 1 / 64)
        for doc, n in enumerate(lengths):
            own = sorted((s, k) for d, s, k, *_ in pieces if d == doc)
            assert [s for s, _ in own] == [sum(k for _, k in own[:i]) for i in range(len(own))] and sum(k for _, k in own) == n
        for q in {p[3] for p in pieces}:
            own = sorted((o, k) for *_, k, s, o in pieces if s == q)
            size = sum(k for _, k in own)
            assert [o for o, _ in own] == [sum(k for _, k in own[:i]) for i in range(len(own))]
            assert size <= 64 and size & (size - 1) == 0
    with pytest.raises(ValueError):
        packing.pack_documents(None, "", max_tokens=100)


def test_balance_evens_out_cost():
    lengths = [32] * 8 + [1] * 256
    loads = {}
    for _, _, n, q, _ in packing.balance(lengths, 64, 1 / 64):
        loads[q] = loads.get(q, 0) + n + n * n / 64
    assert max(loads.values()) <= 1.2 * min(loads.values())


@needs_tokenizer
def test_all_ids_return_once(odd):
    pieces = packing.pack_documents(odd, TOKENIZER, pool_tokens=5000).collect()
    texts = {r.doc_id: r.text for r in odd.collect()}
    for doc_id, text in texts.items():
        copies = 2 if doc_id == 8 else 1
        whole = tokenized(text)
        own = sorted((p.start, bytes(p.token_ids)) for p in pieces if p.doc_id == doc_id)
        assert sum(len(ids) for _, ids in own) == copies * len(whole)
        assert all(whole[4 * s:4 * s + len(ids)] == ids for s, ids in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.token_ids) // 4))
    for own in sequences.values():
        end = 0
        for offset, n in sorted(own):
            assert offset == end
            end += n
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack_documents(odd.limit(0), TOKENIZER).count() == 0
