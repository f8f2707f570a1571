"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A text is cut where no vocabulary piece can cross. The distinct segments of a batch become
ragged arrays of symbols, whose lowest-rank pairs are merged at the same time in all segments;
the surviving symbols are counted. A fixed-size table remembers the counts of recent segments,
so frequent words are merged once.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm.bpe import UNKNOWN, PieceVocabulary, spread
from lotpulse.llm.text_blocks import blocks, map_texts, range_hashes

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096


class SegmentCounter:
    """Counts tokens of texts, remembering the counts of recent segments."""

    SLOTS = 1 << 20

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.memory: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "memory": None}

    def merge_and_count(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each segment, by merging; a character outside the vocabulary counts its UTF-8 bytes."""
        symbols = self.vocabulary.symbol[points[spread(starts, lengths)]]
        left = self.vocabulary.merges.apply(symbols, lengths)
        code = left - UNKNOWN
        weight = (left >= 0).astype(np.int64) + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        return np.add.reduceat(weight, np.cumsum(lengths) - lengths)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if self.memory is None:
            self.memory = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int64)
        keys, known = self.memory
        out = []
        for _, block in blocks([" " + t if t else "" for t in texts]):
            starts, ends = self.vocabulary.cuts(block.points, block.starts, block.ends)
            hashes = range_hashes(np.where(block.points == 0x2581, 32, block.points), starts, ends)
            slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
            counts = known[slots]
            new = np.flatnonzero(keys[slots] != hashes)
            if len(new):
                distinct, first, group = np.unique(hashes[new], return_index=True, return_inverse=True)
                at = new[first]
                found = self.merge_and_count(block.points, starts[at], ends[at] - starts[at])
                counts[new] = found[group]
                keys[slots[at]], known[slots[at]] = distinct, found
                # Two segments can share a slot; numpy keeps the last of each array, so both agree.
            out.append(np.bincount(block.row_of(starts), weights=counts, minlength=block.rows).astype(np.int64))
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def count_tokens(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    The count is that of the model's own encoder, without begin or end marks. A null text is
    empty and has no tokens. Repeated ids give repeated rows; other columns are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(SegmentCounter(PieceVocabulary(model_path)))

    def measure(texts: list[str]) -> dict[str, np.ndarray]:
        n = counter.value.count(texts)
        sizes = np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], np.int64)
        return {"n_bytes": sizes, "n_tokens": n, "over_limit": n > max_tokens}

    return map_texts(docs, id_column, text_column, measure, "n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document below ``root``; the vocabulary lies in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), model)
