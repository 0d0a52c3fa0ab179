"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to three bytes long is counted
over a bounded sample of labelled texts. A byte costs its code length after the
longest context that has seen it, plus the escapes from the longer ones (escape
method C). Statistics are frozen after training, so the cost of every context
that was seen is written out once as a table, and the language that codes a
whole text in the fewest bits wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.text_arrays import slices, utf8_column
from rillet.llm.worker_cache import kept

UNKNOWN = "und"
ORDER = 3
GRAM_SCHEMA = "lang string, gram long, n long"


@dataclass(frozen=True)
class LanguageModel:
    """Counts of four-byte strings by language, and how many bytes get a symbol of their own."""

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    counts: tuple[np.ndarray, ...]
    symbols: int = 48


def byte_grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every byte with the three before it in its text (zeros before the text begins)."""
    grams = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        before = np.zeros_like(data)
        before[back:] = data[:-back]
        for step in range(back):
            before[(starts + step)[starts + step < len(data)]] = 0
        grams |= before.astype(np.uint32) << np.uint32(8 * back)
    return grams


def folded(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def train_language_model(labelled: DataFrame, texts_per_language: int = 400, symbols: int = 48) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``texts_per_language`` rows a language.

    The sample is the rows whose hashed ``doc_id`` is smallest. Rows without a
    text or a language are left out; with no rows the model knows no language.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= texts_per_language)
        .select("doc_id", "lang")
        .distinct()
    )

    def count(batches):
        for batch in batches:
            data, offsets = utf8_column(batch, "text")
            languages = np.array(batch.column(0).to_pylist(), object)
            for first, last in slices(offsets):
                for language in sorted(set(languages[first:last])):
                    rows = first + np.flatnonzero(languages[first:last] == language)
                    parts = [data[offsets[r] : offsets[r + 1]] for r in rows]
                    starts = np.cumsum([0, *map(len, parts)])[:-1]
                    grams, n = np.unique(byte_grams(folded(np.concatenate(parts)), starts), return_counts=True)
                    columns = [pa.array([language] * len(n), pa.string()), pa.array(grams, pa.int64()), pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    # At most ``texts_per_language`` ids a language are sent out.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    table = sample.mapInArrow(count, GRAM_SCHEMA).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    groups = sorted(table.groupby("lang"), key=lambda x: x[0])
    return LanguageModel(
        tuple(name for name, _ in groups),
        tuple(g["gram"].to_numpy(np.uint32) for _, g in groups),
        tuple(g["n"].to_numpy(np.int64) for _, g in groups),
        symbols,
    )


class CodeLengths:
    """A model written out: bits of each symbol after any three symbols, by language.

    Most rows of three symbols occur in no language. They cost what their last
    two do and share a block of the table with them, which keeps it small.
    """

    @classmethod
    def shared(cls, model: LanguageModel) -> CodeLengths:
        key = (model.languages, model.symbols, tuple((len(g), int(g.sum()), int(n.sum())) for g, n in zip(model.grams, model.counts)))
        return kept(key, lambda: cls(model))

    def __init__(self, model: LanguageModel):
        size = self.size = model.symbols
        seen = np.zeros(256, np.int64)
        for grams, counts in zip(model.grams, model.counts):
            np.add.at(seen, grams & 255, counts)
        common = np.argsort(-seen, kind="stable")[: size - 1]
        self.symbol = np.zeros(256, np.int32)  # 0: any other byte
        self.symbol[common] = np.arange(1, size)
        self.symbol[0] = 0
        self.symbol[65:91] = self.symbol[97:123]
        codes = [self.coded(grams) for grams in model.grams]
        seen = np.unique(np.concatenate(codes) // size)
        self.block = np.tile(np.arange(size**2, dtype=np.int32), size)
        self.block[seen] = size**2 + np.arange(len(seen))
        self.table = np.empty(((size**2 + len(seen)) * size, len(model.languages)), np.float32)
        for at, (code, counts) in enumerate(zip(codes, model.counts)):
            pairs = np.bincount(code % size**3, counts, size**3).astype(np.float32)
            shorter = self.lengths(pairs.reshape([size] * 3)).reshape(-1, size)
            place = np.searchsorted(seen, code // size) * size + code % size
            own = np.bincount(place, counts, len(seen) * size).astype(np.float32).reshape(-1, size)
            self.table[: size**3, at] = shorter.reshape(-1)
            self.table[size**3 :, at] = self.escaping(own, shorter[seen % size**2]).reshape(-1)

    def coded(self, grams: np.ndarray) -> np.ndarray:
        """Four-byte strings as numbers of four symbols."""
        code = np.zeros(len(grams), np.int64)
        for shift in (24, 16, 8, 0):
            code = code * self.size + self.symbol[(grams >> np.uint32(shift)) & np.uint32(255)]
        return code

    def lengths(self, counts: np.ndarray) -> np.ndarray:
        """Bits of the last symbol after the ones before it, escaping to shorter contexts."""
        return self.escaping(counts, self.lengths(counts.sum(0)) if counts.ndim > 1 else np.float32(np.log2(self.size)))

    @staticmethod
    def escaping(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits of the last symbol, where ``shorter`` has those after one symbol less."""
        total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = np.log2((total + kinds) / counts)
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
        return np.where(counts > 0, hit, escape + shorter).astype(np.float32)

    def bits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of every text under every language."""
        symbols = self.symbol[data]
        context = np.zeros_like(symbols)
        for back in range(1, ORDER + 1):
            before = np.zeros_like(symbols)
            before[back:] = symbols[:-back]
            for step in range(back):
                before[(starts + step)[starts + step < len(data)]] = 0
            context += before * self.size ** (back - 1)
        return np.add.reduceat(self.table[self.block[context] * self.size + symbols], starts, axis=0, dtype=np.float64)


def language_column(model: LanguageModel, text: Column) -> Column:
    """``struct<lang_pred, score>`` of a text column, from the text alone.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where the model knows no language. ``score`` is the share of the
    winner when each language weighs two to the power of minus its bits.
    """

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_column(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        lengths = CodeLengths.shared(model) if model.languages else None
        for first, last in slices(offsets) if lengths else ():
            part = data[offsets[first] : offsets[last]]
            starts = offsets[first:last] - offsets[first]
            rows = np.flatnonzero(np.diff(offsets[first : last + 1]))
            if not len(rows):
                continue
            letter = np.add.reduceat(((part | 32) >= 97) & ((part | 32) <= 122), starts[rows], dtype=np.int64) > 0
            for i in np.flatnonzero(~letter):
                letter[i] = any(c.isalpha() for c in texts[first + int(rows[i])].as_py())
            bits = lengths.bits(part, starts[rows])
            share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            best[first + rows] = np.where(letter, bits.argmin(1), -1)
            score[first + rows] = np.where(letter, share, 0)
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best % (len(model.languages) + 1)))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred: string, score: double>")(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, that training never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
