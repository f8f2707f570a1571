"""Quality rules: reject texts that repeat themselves or compress like noise.

Prose compresses within a narrow range that depends on its length. Text far above the
range repeats itself; text far below it is random data, such as encoded files. Each text is
compressed as a whole and in fixed chunks, the last of which ends with the text, so that a long
text cannot hide a repetitive or incompressible part among good ones.

Two plain rules come first: a text needs 20 words, and at most 30 % of its words may lie in
eight-word passages that the text holds twice or more.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm.text_blocks import blocks, filter_texts, map_texts, range_hashes, row_key

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
ZSTD_LEVEL = 3
CHUNK_BYTES = 4096
# A text fails if more than this share of its full chunks lies outside the chunk limits.
MAX_BAD_CHUNKS = 0.25
CHUNK_LIMITS = (1.35, 4.0)
# Smallest and largest ratio of raw to compressed size, for texts of at least so many bytes.
RATIO_BANDS = (
    (0, 0.0, 3.0),
    (128, 0.95, 3.0),
    (512, 1.2, 3.0),
    (2048, 1.35, 3.5),
    (16384, 1.4, 4.5),
    (131072, 1.4, 6.0),
)

SYMBOLS = re.compile(r"[#*$%&|<>]")
OUTPUT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def compression(text: str, compressor: zstandard.ZstdCompressor) -> tuple[int, float, float]:
    """Bytes of a text, its compression ratio, and the share of its full chunks outside the chunk limits."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return 0, 0.0, 0.0
    ratio = len(data) / len(compressor.compress(data))
    low, high = CHUNK_LIMITS
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(data) % CHUNK_BYTES:
        # The rest is checked in a full chunk that overlaps the one before it.
        starts.append(len(data) - CHUNK_BYTES)
    chunks = [CHUNK_BYTES / len(compressor.compress(data[i : i + CHUNK_BYTES])) for i in starts]
    return len(data), ratio, sum(not low <= c <= high for c in chunks) / max(1, len(chunks))


def repeated_words(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Words of each text inside any window of words that the text holds at least twice."""
    n = len(hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(n_rows, np.int64)
    at = np.arange(n)
    at = at[rows[at] == rows[at + WINDOW_WORDS - 1]]
    keys = row_key(rows[at], range_hashes(hashes, at, at + WINDOW_WORDS))
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    at = at[sizes[group] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW_WORDS, -1)
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=n_rows)


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """The columns of ``OUTPUT`` for whole texts."""
    parts = []
    compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
    for first, block in blocks(texts):
        starts, ends = block.words()
        rows = block.row_of(starts)
        n_words = np.bincount(rows, minlength=block.rows)
        word_chars = np.bincount(rows, weights=ends - starts, minlength=block.rows).astype(np.int64)
        repeats = repeated_words(rows, range_hashes(block.points, starts, ends), block.rows)

        line_ends = np.flatnonzero(block.points == 10)
        line_starts = np.concatenate([[0], line_ends[:-1] + 1])
        with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        line_rows = block.row_of(line_starts)
        keys = row_key(line_rows, range_hashes(block.points, line_starts, line_ends))
        earlier = np.ones(len(keys), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        dup_lines = np.bincount(line_rows[earlier], minlength=block.rows)

        own = texts[first : first + block.rows]
        symbols = np.array([len(SYMBOLS.findall(t)) for t in own], np.int64)
        sizes, ratios, bad = np.array([compression(t, compressor) for t in own], float).reshape(-1, 3).T
        band = np.searchsorted([b[0] for b in RATIO_BANDS], sizes, "right") - 1
        low, high = (np.array([b[k] for b in RATIO_BANDS])[band] for k in (1, 2))
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        good = (ratios >= low) & (ratios <= high) & (bad <= MAX_BAD_CHUNKS)
        parts.append((n_words, word_chars, symbols, dup_lines, repeats, failed, ~failed & good, ratios, bad))
    names = [column.split()[0] for column in OUTPUT.split(", ")]
    return dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True))


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's quality measures and whether it is ``kept``.

    One row per row of ``docs``, repeated ids included. A null text is measured as an empty
    one, which has no words and fails. Columns other than the two named are ignored.
    """
    return map_texts(docs, id_column, text_column, measure, OUTPUT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document below ``root``."""
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents whose ``text`` passes the quality rules, with all their columns."""
    return filter_texts(docs, "text", lambda texts: measure(texts)["kept"])
