"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables folder)`` and returns a DataFrame that
is stored and read again as the next stage's documents. All but the last return
the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import find_leaks
from rillet.llm.language_id import UNKNOWN, language_column, train_language_model
from rillet.llm.line_dedup import remove_repeated_lines
from rillet.llm.packing import pack_documents
from rillet.llm.shingle_join import near_duplicate_groups
from rillet.llm.stored import join_by_size, stored
from rillet.llm.token_counts import read_definition, tokenizer_file
from rillet.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    Where no document has a known language, there is no model to ask and the
    letters alone decide.
    """
    model = train_language_model(docs.where(F.col("lang") != UNKNOWN))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_column(model, F.col("text"))["lang_pred"] != UNKNOWN)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated runs of lines, and drop documents of which nothing is left.

    A null or empty text stays as it is. ``n_chars`` follows the text.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")], F.lit(0)).alias("others")
    cut = remove_repeated_lines(docs.select("doc_id", "text", others)).where("n_removed = 0 or trim(text) <> ''")
    n_chars = F.char_length("text")
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return cut.select(*[column.alias(c) for c, column in columns.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id.

    Ids may be null or repeated, so rows are numbered first. The numbers are
    stored, as another scan could deal them out differently.
    """
    rows = stored(docs.select(_given(docs), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "given.text")).select(F.col("doc_id").alias("row"), "component_id")
    rank = F.struct(F.isnull("given.doc_id"), "given.doc_id", "row").alias("rank")
    members = stored(groups.join(rows.select("row", rank), "row"), "group-members")
    several = members.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = join_by_size(members, several, "component_id", "inner").where("row <> first.row").select("row")
    return join_by_size(rows, copies, "row", "left_anti").select("given.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whether they have an id or not."""
    keyed = docs.select(_given(docs), F.md5("text").alias("key"))
    leaks = find_leaks(keyed.select(F.col("key").alias("doc_id"), "given.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return join_by_size(keyed, leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("given.*")


def _given(docs: DataFrame) -> Column:
    """All columns as one, so that those a stage adds cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences.

    A null or empty text is packed as its end mark alone, and repeated rows are
    packed each time.
    """
    return pack_documents(docs, read_definition(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmarks", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
