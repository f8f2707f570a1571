"""SentencePiece encoding with seeded merge-dropout, and its decoding.

Training on several segmentations of the same words makes a model robust to spelling. While
a segment's candidate merges are taken from the agenda in order of rank, each one is skipped
with a fixed probability. The choice is a keyed hash of the seed, the document, the place in its
text and the candidate's turn, so that a rerun, a retry on another machine or another partitioning
gives the same pieces, and another seed gives others.

Every occurrence of a segment has its own draws. Occurrences in a batch whose draws turn out alike
are encoded once; most often that is where nothing is skipped.

Decoding gives back the exact text. Characters outside the vocabulary are written as bytes; so
is a literal U+2581, which the vocabulary otherwise uses for spaces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.bpe import UNKNOWN, PieceVocabulary, spread
from lotpulse.llm.text_blocks import blocks, mix, range_hashes, text_slices
from lotpulse.llm.token_counts import MODEL_FILE

DROPOUT = 0.1
SEED = 17
# Draws that are compared to find occurrences that can share their pieces.
MAX_DRAWS = 64


class PieceSampler:
    """Encodes whole texts with merge-dropout and decodes piece ids."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float = DROPOUT, seed: int = SEED):
        self.vocabulary, self.seed = vocabulary, np.uint64(seed)
        self.limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.symbol = vocabulary.symbol.copy()
        self.symbol[0x2581] = UNKNOWN + 0x2581
        data = [p.replace("▁", " ").encode() for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids):
            data[i] = bytes([byte])
        for i in vocabulary.silent:
            data[i] = b""
        self.sizes = np.array([len(d) for d in data], np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(data), np.uint8)

    def _skipped(self, keys: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether the candidate whose turn it is gets skipped, for each occurrence's key."""
        return mix(keys + (np.atleast_1d(turn).astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407)) < self.limit

    def _draws(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A number for each occurrence; those of one segment with equal numbers have equal pieces.

        It holds the draws, one bit each, up to the last that can matter: ``length - 1`` merges leave
        a single symbol, and each merge adds at most two candidates to the first ``length - 1``.
        """
        drawn = np.zeros(len(keys), np.uint64)
        live = np.flatnonzero(lengths > 1) if self.limit else np.zeros(0, np.int64)
        merges = lengths - 1
        for turn in range(MAX_DRAWS):
            if not len(live):
                return drawn
            skipped = self._skipped(keys[live], turn)
            drawn[live] |= skipped.astype(np.uint64) << np.uint64(turn)
            merges[live] -= ~skipped
            live = live[(merges[live] > 0) & (turn + 1 < 3 * (lengths[live] - 1))]
        drawn[live] = keys[live]
        return drawn

    def _segments(self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of some segments, one after another, and how many each has."""

        turns = np.zeros(len(lengths), np.int64)

        def skip(rows, positions, left, right):
            turns[rows] += 1
            return self._skipped(keys[rows], turns[rows] - 1)

        merged = self.vocabulary.merges.apply(symbols, lengths, skip if self.limit else None)
        owner = np.repeat(np.arange(len(lengths)), lengths)[merged >= 0]
        merged = merged[merged >= 0]
        points = np.maximum(merged - UNKNOWN, 0)
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        unknown = merged >= UNKNOWN
        ids = np.repeat(merged, width)
        data = points[unknown].astype("<u4").tobytes().decode("utf-32-le", "replace").encode()
        ids[np.repeat(unknown, width)] = self.vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
        return ids, np.bincount(owner, weights=width, minlength=len(lengths)).astype(np.int64)

    def encode(self, texts: list[str], documents: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and how many each text has.

        ``documents`` has a number for each text; equal texts with other numbers get other draws.
        """
        documents = np.zeros(len(texts), np.uint64) if documents is None else documents.astype(np.uint64)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for top, block in blocks([" " + t if t else "" for t in texts]):
            starts, ends = self.vocabulary.cuts(block.points, block.starts, block.ends)
            rows = block.row_of(starts)
            if not len(starts):
                sizes.append(np.zeros(block.rows, np.int64))
                continue
            text_keys = range_hashes(block.points, block.starts, block.ends) ^ mix(documents[top : top + block.rows] + self.seed)
            keys = mix(text_keys[rows] ^ mix(starts - block.starts[rows] + 1))
            alike = mix(range_hashes(block.points, starts, ends) ^ mix(self._draws(keys, ends - starts) + np.uint64(1)))
            _, first, group = np.unique(alike, return_index=True, return_inverse=True)
            lengths = ends[first] - starts[first]
            found, counts = self._segments(self.symbol[block.points[spread(starts[first], lengths)]], lengths, keys[first])
            places = np.cumsum(counts) - counts
            ids.append(found[spread(places[group], counts[group])])
            sizes.append(np.bincount(rows, weights=counts[group], minlength=block.rows).astype(np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts whose piece ids lie one after another in ``ids``."""
        data = self.bytes[spread(self.at[ids], self.sizes[ids])].tobytes()
        ends = np.cumsum(np.append(0, self.sizes[ids]))[np.cumsum(np.append(0, sizes))]
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_texts(
    docs: DataFrame,
    model_path: str,
    dropout: float = DROPOUT,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_pieces, lossless, ids`` for every row of ``docs``.

    ``lossless`` tells whether decoding gave the text back. A null text is empty and has no
    pieces. Repeated rows stay and get equal pieces; other columns are ignored.
    """
    sampler = docs.sparkSession.sparkContext.broadcast(PieceSampler(PieceVocabulary(model_path), dropout, seed))
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(id_column).alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, 1):
                ids, sizes = sampler.value.encode(texts, rows.column(2).to_numpy())
                same = [a == b for a, b in zip(sampler.value.decode(ids, sizes), texts, strict=True)]
                borders = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                columns = [rows.column(0), pa.array(sizes), pa.array(same), pa.ListArray.from_arrays(borders, pa.array(ids))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "lossless", "ids"])

    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(run, f"doc_id {kind}, n_pieces long, lossless boolean, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` of every row of ``encoded``, from its piece ``ids``; null ids give an empty text."""
    sampler = encoded.sparkSession.sparkContext.broadcast(PieceSampler(PieceVocabulary(model_path)))
    source = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = sampler.value.decode(lists.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled pieces of every document below ``root``; the vocabulary lies in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model)
