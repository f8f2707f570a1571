"""Texts as flat arrays: splitting, hashing and grouping without a Python step per word.

A *block* joins a run of whole texts into one array of code points. Words, lines and
windows are then index ranges into that array, and each range is named by a 64-bit hash.
Blocks hold about a million characters (one text of any length always stays whole), so a
worker's memory does not depend on the size of its partition.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ROW = np.uint64(0xD6E8FEB86659FD93)

# ASCII white space: space and U+0009 to U+000D.
ASCII_SPACE = np.zeros(128, bool)
ASCII_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_CHARS + 1)
            up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return cls.up, cls.down


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range; equal contents hash equally."""
    up, down = _Powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Whole texts joined into one array of code points, each followed by a line feed."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts) + "\n"
        self.points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + 1)])[:-1]
        self.ends = self.starts + self.lengths
        self.rows = len(texts)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each (ascending or not) position lies in."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def per_row(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending ``positions`` lie in each text."""
        edges = np.searchsorted(positions, np.append(self.starts, len(self.points)))
        return np.diff(edges)

    def ascii_mask(self, table: np.ndarray, beyond: bool) -> np.ndarray:
        """``table`` looked up for ASCII characters, ``beyond`` for all others."""
        full = np.append(table, beyond)
        return full[np.minimum(self.points, 128)]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of true positions; a run never leaves its text."""
        inside = inside.copy()
        inside[self.ends] = False
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
        return edge[::2], edge[1::2]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of characters other than ASCII white space."""
        return self.runs(self.ascii_mask(~ASCII_SPACE, True))

    def lower_ascii(self) -> np.ndarray:
        """The code points with A to Z lower-cased."""
        p = self.points
        return p + ((p >= 65) & (p <= 90)) * np.uint32(32)


def row_key(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes made distinct per text, to group repeated content within one text only."""
    return hashes ^ mix(rows.astype(np.uint64) * _ROW + np.uint64(1))


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, Block]]:
    """The texts in order as ``(index of first text, block)``, each block up to ``limit`` characters or one text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, Block(texts[first:i])
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, Block(texts[first:])


def map_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    function: Callable[[list[str]], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """One output row per document: its id and what ``function`` returns for its text.

    ``function`` gets a list of texts (a null text is empty) and returns one array for
    each further column of ``schema``. Other columns of ``docs`` are never read.
    """
    out = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, 1):
                columns = function(texts)
                arrays = [pa.array(c, types.field(name).type) for name, c in columns.items()]
                yield pa.RecordBatch.from_arrays([rows.column(0), *arrays], ["doc_id", *columns])

    return out.mapInArrow(run, f"doc_id {dict(out.dtypes)['doc_id']}, {schema}")


def filter_texts(docs: DataFrame, text_column: str, keep: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose text ``keep`` is true (a null text counts as empty), columns unchanged."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, at):
                yield rows.filter(pa.array(keep(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with the texts of one column: about ``limit`` bytes of text each, or one row."""
    text = batch.column(column)
    total = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(total):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        rows = batch.slice(first, last - first)
        yield rows, [t or "" for t in rows.column(column).to_pylist()]
        first = last


@lru_cache
def letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that combines with one, else 0."""
    value = {"L": 2, "M": 1}
    return np.array([value.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)

