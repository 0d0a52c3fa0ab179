"""Exact copies of texts, against grouping in plain Python."""

import hashlib
import re
from collections import defaultdict

import pytest

from rillet.llm.exact_dedup import drop_exact_copies, exact_copies

SCHEMA = "doc_id long, text string, run string, n long, first long, kept int"


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def made_up_rows():
    texts = ["a b", "a  b", "a\tb", "a b", " a b", "", None, " ", "\n\r", "x" * 300_000, "É", "é"]
    rows = [(i, texts[i * 7 % len(texts)]) for i in range(60)]
    # A third of all rows hold one text; ids are missing or shared.
    rows += [(1000 - i, "often") for i in range(60)] + [(None, "often"), (None, "alone"), (7, "twice"), (7, "twice"), (7, "other")]
    return rows


@pytest.mark.parametrize("partitions, fan_in", [(1, 16), (7, 2), (40, 3)])
def test_smallest_id_of_each_text_stays(spark, partitions, fan_in):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1, 1, 1) for r in rows], SCHEMA).repartition(partitions)
    groups = defaultdict(list)
    for i, text in rows:
        groups[plain(text)].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = True
        for i in sorted(ids, key=lambda i: (i is None, i)):
            want.append((i, keep, len(ids), first, digest))
            first = False
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs, fan_in).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    left = drop_exact_copies(docs, fan_in)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), plain(r.text)) for r in left.collect()) == sorted((str(i), t) for t, ids in groups.items() for i in [min((i for i in ids if i is not None), default=None)])


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).count() == 0 and drop_exact_copies(empty).count() == 0
