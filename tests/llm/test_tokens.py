"""Token counts, token files and packing against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillet.llm import packing, token_files
from rillet.llm.pieces import PieceEncoder
from rillet.llm.token_counts import count_tokens, read_definition, tokenizer_file


def expected(name, texts, end):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: library.encode(t or "", add_special_tokens=False).ids + end for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts(documents, empty, texts):
    definition = read_definition(tokenizer_file("byte_bpe_50k.json"))
    want = expected("byte_bpe_50k.json", texts, [])
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents, definition, 50).collect()}
    assert got == {i: (len((texts[i] or "").encode()), len(x), len(x) > 50) for i, x in want.items()}
    assert count_tokens(empty, definition).count() == 0


def test_files_round_trip(spark, documents, texts, scratch):
    want = expected("byte_bpe_50k.json", texts, [2])
    token_files.write_token_files(documents, read_definition(tokenizer_file("byte_bpe_50k.json")), 2, f"{scratch}/ids")
    at = 0
    for row in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = want[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), crc(ids))
        at += len(ids)
    assert at == sum(map(len, want.values()))


@pytest.mark.parametrize("width", [1, 8, 13, 16, 17])
def test_segment_random_access(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 20_000).astype(np.uint32)
    segment = token_files.Segment(token_files.write_segment(np.array([4, 9]), np.array([5_000, 15_000]), ids, width))
    for a, b in [(0, 1), (4_095, 4_097), (100, 15_000), (19_999, 20_000), (7, 7)]:
        assert (segment.ids(a, b) == ids[a:b]).all()
    assert (segment.document(1) == ids[5_000:]).all()


def test_packing(documents, empty, texts):
    definition = read_definition(tokenizer_file("word_bpe_49k.json"))
    want = expected("word_bpe_49k.json", texts, [0])
    sequences = {}
    rows = packing.pack_documents(documents, definition, capacity=256).collect()
    for r in rows:
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert r.start == 256 * r.piece and len(ids) == r.length and crc(ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, definition).count() == 0


def test_plan_uses_exact_complements():
    counts = np.zeros(101, np.int64)
    for length, n in {60: 6, 40: 2, 25: 2, 15: 2, 20: 4, 10: 2}.items():
        counts[length] = n
    plan = packing.complement_plan(counts)
    # 620 places need seven sequences of 100, six of them full.
    assert plan[:, 3].max() + 1 == 7


def thue_morse(first, second, steps):
    """Two different words whose polynomial hashes modulo 2**64 agree for every odd base."""
    a, b = first, second
    for _ in range(steps):
        a, b = a + b, b + a
    return a, b


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_and_colliding_words(name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1 {chr(c)}b" for c in codes[i : i + 40]) for i in range(0, len(codes), 40)]
    texts += [*thue_morse("a", "b", 10), " ".join(thue_morse("a", "b", 11))]
    encoder = PieceEncoder(read_definition(tokenizer_file(name)))
    for i in range(0, len(texts), 2000):
        some = texts[i : i + 2000]
        ids, counts = encoder.encode(some)
        want = [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == [x for ids in want for x in ids]
        assert (encoder.count(some) == counts).all()
