"""Stages of the corpus pipeline on tables without labels or ids."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay(spark, documents, texts, label):
    docs = documents.withColumn("lang", F.lit(label).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}


def test_one_row_of_each_group_stays_without_ids(spark, texts):
    rows = [(None, texts[1]), (None, texts[1]), (None, texts[3]), (9, texts[17]), (9, texts[17]), (9, texts[4]), (None, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert len(kept) == 3 and {(9, texts[17]), (8, texts[4])} < {tuple(r) for r in kept}


def test_benchmark_items_are_found_without_ids(spark, texts, scratch):
    item = " ".join(texts[17].split()[100:130])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, texts[17]), (None, texts[1]), (3, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, docs, scratch).collect()
    assert {tuple(r) for r in kept} == {(None, texts[1]), (3, None)}


def test_stages_keep_columns_whatever_their_names(spark, texts, scratch):
    names = ["others", "n_removed", "doc_id", "n_lines", "text", "given", "row", "key", "n.chars", "component_id"]
    passage = "\n".join(texts[17].split()[:8])
    item = " ".join(texts[17].split()[100:130])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    bodies = {1: texts[1], 2: texts[1], 3: texts[17], 4: None, 5: f"{passage}\nfive", 6: f"six\n{passage}"}
    rows = [(-1, -2, i, -4, text, f"g{i}", -7, -8, -9, -10) for i, text in bodies.items()]
    schema = ", ".join(f"`{n}` {'string' if n in ('text', 'given') else 'long'}" for n in names)
    docs = spark.createDataFrame(rows, schema).repartition(2)
    for stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_leaked_benchmarks):
        docs = stage(spark, docs, scratch)
        assert docs.columns == names
    got = {r[2]: tuple(r) for r in docs.collect()}
    bodies[6] = "six"
    assert got == {i: (-1, -2, i, -4, bodies[i], f"g{i}", -7, -8, -9, -10) for i in (1, 4, 5, 6)}
