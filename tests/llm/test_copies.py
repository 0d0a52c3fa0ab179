"""Operators that find copies, against brute force over made-up texts."""

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from rillet.llm.decontamination import find_leaks
from rillet.llm.line_dedup import remove_repeated_lines
from rillet.llm.shingle_join import near_duplicate_groups, parity_sketch, prefix_meetings, prefix_table, shingle_frequencies
from rillet.llm.shingle_join import shingle_sets
from rillet.llm.suffix_dedup import remove_repeated_strings
from rillet.llm.text_arrays import slices, utf8_column


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups(documents, empty, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 2
    assert near_duplicate_groups(empty).count() == 0


def test_sets_of_a_large_batch_need_little_memory_at_once():
    texts = [" ".join(f"w{i}-{k}" for k in range(300)) for i in range(2000)]
    data, offsets = utf8_column(pa.RecordBatch.from_pydict({"text": texts}), "text")
    tracemalloc.start()
    try:
        found = sum(len(s) for a, b in slices(offsets) for s in shingle_sets(data, offsets[a : b + 1]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2000 * 296
    assert most < 20_000_000


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in (0, 1, 40, 300, 5000):
        pool = np.unique(rng.integers(0, 1 << 63, size + 60, dtype=np.uint64))
        a, b = pool[:size], pool[rng.integers(0, 60) :]
        differing = sum(int(x).bit_count() for x in (parity_sketch(a) ^ parity_sketch(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))
    assert not parity_sketch(pool[:0]).any()


def test_sets_just_below_the_similarity_do_not_meet(spark):
    """Sets that share 340 shingles of 400 meet nowhere; those that share 380 do."""
    body = [f"w{i}" for i in range(344)]
    rows = [(i, " ".join([*body, *(f"own{i}-{k}" for k in range(60))])) for i in range(6)]
    rows += [(i, " ".join([*(f"v{k}" for k in range(384)), *(f"own{i}-{k}" for k in range(20))])) for i in (7, 8)]
    # Short texts that repeat the own words of the first six, so that no list ends early for want of company.
    rows += [(10 + i, " ".join(f"own{i}-{k}" for k in range(60))) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = prefix_table(docs, shingle_frequencies(docs))
    met = prefix_meetings(sets, spark.createDataFrame([], "doc_id long, tie long")).select("x.doc_id", "y.doc_id")
    assert {tuple(r) for r in met.collect()} == {(7, 8)}


def test_repeated_strings(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    got = {r.doc_id: r for r in remove_repeated_strings(documents).collect()}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        want = (len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want
        assert got[i].kept_text == kept.decode(errors="ignore")


def test_repeated_strings_of_texts_without_ids(spark, texts):
    passage = (texts[17] * 2)[:400]
    rows = [(None, "x" * 30 + passage + "y" * 700 + passage), (None, "another text " * 3), (5, texts[1][:900]), (5, texts[17][5000:5900])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = Counter((i, len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows[1:])
    got = remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.kept_sha256) for r in got if r.n_removed == 0) == want
    assert [r.doc_id for r in got if r.n_removed] == [None]


def test_line_dedup(documents, texts):
    rows = {r.doc_id: r for r in remove_repeated_lines(documents).collect()}
    assert rows[14].text == "a\nb\nc\nd" and rows[15].text == "x\ny" and rows[15].n_removed == 3
    assert rows[1].text == texts[1] and rows[2].text == ""
    assert rows[6].text is None and rows[6].n_lines == 0 and rows[1].row == "r"


def test_line_dedup_of_texts_that_share_an_id(spark):
    passage = "a\nb\nc"
    for i in (None, 7):
        rows = [(i, f"{passage}\n1\n2\n3\n4\n5\n6\n7\n8\n9"), (i, f"k\nl\nm\nn\n{passage}\no"), (i, f"{passage}\nz")]
        got = [r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
        assert sum(passage in t for t in got) == 1
        assert {t.replace(f"{passage}\n", "") for t in got} == {t.replace(f"{passage}\n", "") for _, t in rows}


def test_leaks(spark, documents, texts):
    words = " ".join(texts[17].split()[100:130])
    items = [(1, words.replace("a", "A")), (2, "one two three"), (3, None), (4, "not in any of these texts at all")]
    found = find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(17, 1, 1.0)]
