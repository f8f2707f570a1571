"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; every piece then goes into the fullest sequence
that still has room for it, longest pieces first:

1. The pieces are range-sorted by length, which gives each piece a rank among those of its
   length. Frequent lengths spread over several partitions.
2. Supersteps go down the lengths. All pieces of one length are matched at once: a sweep up
   the sorted gaps finds the smallest that fits, piece and gap of equal rank come together,
   and the remaining room returns to the sorted gaps. Lengths are whole tokens, so a step
   handles runs of equal gaps and its cost does not depend on the number of documents.
3. Every piece looks its rank up in the matched runs and learns its sequence and offset.

Only counts per length leave the executors: at most one number per length and partition border.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.bpe import ByteVocabulary, spread
from lotpulse.llm.text_blocks import blocks, range_hashes, text_slices
from lotpulse.session import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class TokenEncoder:
    """Token ids of whole texts, remembering the ids of recent words in a table of fixed size."""

    SLOTS = 1 << 20
    POOL = 1 << 22

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.keys: np.ndarray | None = None

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "keys": None}

    def _forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.at, self.size = np.zeros(self.SLOTS, np.int64), np.zeros(self.SLOTS, np.int64)
        self.pool, self.used = np.zeros(self.POOL, np.int32), 0

    def _merge(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, one after another, and how many each has."""
        points = points[spread(starts, lengths)]
        n_bytes = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        data = np.frombuffer(points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8)
        sizes = np.add.reduceat(n_bytes, np.cumsum(lengths) - lengths)
        ids = self.vocabulary.merges.apply(self.vocabulary.byte_ids[data], sizes)
        left = ids >= 0
        return ids[left], np.add.reduceat(left.astype(np.int64), np.cumsum(sizes) - sizes)

    def encode(self, texts: list[str], tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by its id in ``tails``, and how many each text has with it."""
        ids, sizes = [], []
        for first, block in blocks(texts):
            if self.keys is None or self.used > self.POOL // 2:
                self._forget()
            starts, ends = self.vocabulary.words(block.points, block.starts, block.ends)
            hashes = range_hashes(block.points, starts, ends)
            slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
            at, size = self.at[slots], self.size[slots]
            new = np.flatnonzero(self.keys[slots] != hashes)
            if len(new):
                distinct, some, group = np.unique(hashes[new], return_index=True, return_inverse=True)
                some = new[some]
                fresh, counts = self._merge(block.points, starts[some], ends[some] - starts[some])
                if self.used + len(fresh) > len(self.pool):
                    self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(fresh), np.int32)])
                self.pool[self.used : self.used + len(fresh)] = fresh
                places = self.used + np.cumsum(counts) - counts
                self.used += len(fresh)
                at[new], size[new] = places[group], counts[group]
                self.keys[slots[some]], self.at[slots[some]], self.size[slots[some]] = distinct, places, counts
            per_text = np.bincount(block.row_of(starts), weights=size, minlength=block.rows).astype(np.int64) + 1
            flat = np.empty(per_text.sum(), np.int32)
            last = np.cumsum(per_text) - 1
            inside = np.ones(len(flat), bool)
            inside[last] = False
            flat[inside] = self.pool[spread(at, size)]
            flat[last] = tails[first : first + block.rows]
            ids.append(flat)
            sizes.append(per_text)
        return np.concatenate(ids), np.concatenate(sizes)

    def documents(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole documents, each closed by ``end``, and how many each has.

        The tokenizer's special strings count as their own ids wherever they stand in a text.
        """
        parts, tails, owner = [], [], []
        for i, text in enumerate(texts):
            rest = [(text, end)]
            for string, special in self.vocabulary.special.items():
                if string in text:
                    rest = [
                        (piece, special if k < len(cut) - 1 else tail)
                        for part, tail in rest
                        for cut in [part.split(string)]
                        for k, piece in enumerate(cut)
                    ]
            for part, tail in rest:
                parts.append(part)
                tails.append(tail)
                owner.append(i)
        ids, sizes = self.encode(parts, np.array(tails))
        return ids, np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` tokens: ``doc_id, piece, start, length, ids_crc32`` and perhaps ``ids``.

    Each document ends with an end mark, so an empty or null text is one piece of one token.
    A longer document is cut so that only its first piece can be short. Repeated rows stay.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(ByteVocabulary(tokenizer_path)))
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, 1):
                ids, sizes = encoder.value.documents(texts, END_OF_DOCUMENT)
                pieces = -(-sizes // sequence_tokens)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                number = spread(np.zeros(len(pieces), np.int64), pieces)
                # Pieces are full from the end of the document on.
                ends = sizes[owner] - (pieces[owner] - 1 - number) * sequence_tokens
                starts = np.maximum(ends - sequence_tokens, 0)
                base = (np.cumsum(sizes) - sizes)[owner]
                data = ids.astype("<u4")
                checks = [zlib.crc32(data[a:b]) for a, b in zip(base + starts, base + ends, strict=True)]
                columns = [rows.column(0).take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(starts)]
                columns += [pa.array(ends - starts), pa.array(checks, pa.int64())]
                if with_ids:
                    borders = np.append(base + starts, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {dict(source.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return source.mapInArrow(run, schema + ", ids array<int>" * with_ids)


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit placement of ``counts[length]`` pieces of each length, as runs.

    A run ``(length, rank, sequence, offset)`` puts the piece of that rank among its length
    at ``offset`` of the sequence, the next piece into the next sequence, and so on to the
    next run of the length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, how many)
    rooms: list[int] = []
    runs, opened = [], 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                number = max(1, left // (capacity // length))
                put(capacity, opened, number)
                opened += number
                continue
            room = rooms[k]
            first, number = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[k]
            taken = min(number, left)
            put(room, first + taken, number - taken)
            runs.append((length, rank, first, capacity - room))
            put(room - length, first, taken)
            rank += taken
            left -= taken
    return runs


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every sequence is filled from 0 without a hole.

    ``pieces`` needs a ``length`` of 1 to ``capacity`` and a ``doc_id``; it is stored in the
    checkpoint folder first, since sorting reads it twice.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    stored = pieces.checkpoint()
    order = F.xxhash64("doc_id", *["piece"] * ("piece" in pieces.columns))
    ranked = (
        stored.repartitionByRange("length", order)
        .sortWithinPartitions("length")
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    borders = (
        ranked.groupBy(F.shiftright("_row", 33).alias("part"), "length")
        .agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
        .orderBy("first")
        .collect()
    )
    counts: dict[int, int] = {}
    shifts = []
    for b in borders:
        shifts.append((b["first"], counts.get(b["length"], 0) - b["first"]))
        counts[b["length"]] = counts.get(b["length"], 0) + b["n"]
    runs = sorted(match_lengths(counts, capacity))
    plan = spark.sparkContext.broadcast(
        (np.array(shifts, np.int64).reshape(-1, 2).T, np.array(runs, np.int64).reshape(-1, 4).T)
    )
    at = {c: ranked.columns.index(c) for c in ("length", "_row")}
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, shift), (lengths, ranks, sequences, offsets) = plan.value
        for batch in batches:
            row, length = (batch.column(at[c]).to_numpy(zero_copy_only=False) for c in ("_row", "length"))
            rank = row + shift[np.searchsorted(first, row, "right") - 1]
            # Ranks stay below 2^48 and lengths below 2^15, so one sorted key holds both.
            run = np.searchsorted((lengths << 48) + ranks, (length << 48) + rank, "right") - 1
            kept = [c for i, c in enumerate(batch.columns) if i != at["_row"]]
            placed = [pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([*kept, *placed], names)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return best_fit(token_pieces(docs, tokenizer_path, sequence_tokens), sequence_tokens)


def packed_sequences(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, doc_ids, ids``, ready to train on."""
    placed = best_fit(token_pieces(docs, tokenizer_path, sequence_tokens, with_ids=True), sequence_tokens)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids")
    )


def tokenizer_path() -> str:
    """The byte-level tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Packing of every document below ``root`` into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())
