"""Draws the documents that most resemble a target collection, by hashed word counts.

Every word falls into one of 10,000 buckets. A bucket's *gain* is the logarithm of how much more
often the target's words fall into it than the corpus's. A document's weight is the sum of gains
over its words; noise from a hash of its id turns the highest scores into a random draw in which
every document's chance grows with its weight.

Weights are whole numbers, summed by bit slices. A document's counts become planes of one bit per
bucket (the first plane holds the ones, the next the twos, and so on), and so do the gains, apart
for gains above and below zero. Two planes share as many buckets as their conjunction has bits,
each worth the product of the planes' powers of two.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.numbering import with_positions
from lotpulse.session import new_work_folder

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"
GAIN_UNIT = 1000

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII; capitals become small.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PIECE_BYTES = 1 << 20
ROWS_AT_ONCE = 128


class WordBuckets(dict):
    """The bucket of each word, remembering a bounded number of words."""

    LIMIT = 1 << 20

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        bucket = self[word] = zlib.crc32(word) % self.buckets
        return bucket

    def of(self, text: bytes) -> Iterator[np.ndarray]:
        """Buckets of all words of a text, some million bytes at a time."""
        text, start = text.translate(WORD_BYTES), 0
        while start < len(text):
            end = text.find(b" ", start + PIECE_BYTES)
            end = len(text) if end < 0 else end
            words = text[start:end].split()
            yield np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            start = end


def count_matrix(texts: list[bytes | None], words: WordBuckets) -> np.ndarray:
    """How often each text (row) has a word in each bucket (column)."""
    counts = np.zeros((len(texts), words.buckets), np.int64)
    for row, text in zip(counts, texts, strict=True):
        for found in words.of(text or b""):
            row += np.bincount(found, minlength=words.buckets)
    return counts


def bit_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """``planes[p][row]`` holds bit ``p`` of every number of a row, packed into 64-bit words."""
    padded = np.zeros((len(numbers), -(-numbers.shape[1] // 64) * 64), np.int64)
    padded[:, : numbers.shape[1]] = numbers
    depth = int(numbers.max(initial=0)).bit_length()
    return [np.packbits((padded >> p & 1).astype(bool), axis=1).view(np.uint64) for p in range(depth)]


class GainPlanes:
    """Bit slices of signed gains, to weigh many documents at once."""

    def __init__(self, gains: np.ndarray):
        sides = ((1, np.maximum(gains, 0)), (-1, np.maximum(-gains, 0)))
        self.planes = [(sign << q, plane[0]) for sign, side in sides for q, plane in enumerate(bit_planes(side[None, :]))]

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """The sum of ``count * gain`` of every row."""
        total = np.zeros(len(counts), np.int64)
        for p, plane in enumerate(bit_planes(counts)):
            rows = np.flatnonzero(plane.any(1))  # high counts are rare
            held = plane[rows]
            for worth, gain in self.planes:
                total[rows] += (worth << p) * np.bitwise_count(held & gain).sum(1, dtype=np.int64)
        return total


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Some rows at a time, with the texts of their last column."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            yield rows, rows.column(rows.num_columns - 1).to_pylist()


def corpus_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for _, some in text_parts(batches):
            for text in some:
                for found in words.of(text or b""):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier a word of the target is to fall into it, as a whole number."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array(
        [math.floor(GAIN_UNIT * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def document_weights(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_features, weight`` of every document: its words, and the sum of their gains."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    planes = docs.sparkSession.sparkContext.broadcast(GainPlanes(gains))
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordBuckets(buckets)
        for rows, texts in text_parts(batches):
            counts = count_matrix(texts, words)
            columns = [rows.column(0), pa.array(counts.sum(1)), pa.array(planes.value.weights(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, n_features long, weight long")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: str = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; the drawn ones have a rank.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred are drawn by
    highest score, equal scores by smaller id. A null text has no words and weight 0. A document
    without an id has no score and is never drawn. Repeated rows are scored and ranked each.
    """
    gains = bucket_gains(corpus_counts(docs, text_column), corpus_counts(target, text_column))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-GAIN_UNIT * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    # Stored, since the range sort reads its input twice.
    folder = new_work_folder(docs.sparkSession, "importance")
    document_weights(docs, gains, id_column, text_column).withColumn("score", F.col("weight") + noise).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    able = F.col("score").isNotNull() & (F.col("n_features") >= min_words)
    candidates = scored.where(able)
    drawn = candidates.count() * percent // 100
    ranked = with_positions(candidates, [], [F.desc("score"), F.asc("doc_id"), F.asc("n_features")])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    )


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Every document below ``root``, with the tenth that resembles the benchmark texts ranked."""
    return draw_like_target(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
