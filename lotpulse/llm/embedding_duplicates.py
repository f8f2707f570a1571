"""Groups embeddings that point almost the same way, by cross-polytope hashing.

1. Equal vectors become one *class*, however many there are.
2. A table turns every class by random signs and fast Hadamard transforms and names it by the axes
   it then lies closest to. Near vectors mostly share that bucket. Each class also probes the buckets
   it nearly fell into, so that few tables suffice.
3. Only ids and 128 sign bits go to the buckets. A class goes on if another one there differs in few
   of the bits; on most corpora that leaves a small part of them.
4. Their vectors then meet in the buckets, and exact cosines decide. Crowded buckets are dealt out as
   pairs of slices. Links are counted where they are found, each in the first bucket its two ends
   share, and only sums and one connection per class leave the task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.text_blocks import mix
from lotpulse.operators.graphs import connected_components
from lotpulse.session import ensure_checkpoint_dir, new_work_folder

MIN_COSINE = 0.98
TABLES = 4
TURNS = 3
#: A table's buckets hold about this many classes at most, if these are spread evenly.
BUCKET_CLASSES = 1000
SIGN_BITS = 128
#: At a cosine of 0.98 about 8 of the 128 bits differ, between unrelated vectors 64.
MOST_BITS = 32
SLICE = 1024
ROWS_AT_ONCE = 8192
CLASS = ["key_a", "key_b"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


class CrossPolytopeTables:
    """Random turns of space, and the buckets that vectors fall into after them."""

    def __init__(self, width: int, axes: int, tables: int = TABLES, seed: int = 7):
        # Short vectors are filled up with zeros, so that there are enough axes to tell them apart.
        self.width = max(64, 1 << (width - 1).bit_length())
        self.axes, self.probes = axes, 2**axes
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, axes, TURNS, self.width))

    def buckets(self, vectors: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector its buckets by table, ``[row, table, probe]`` with its own first, and 128 sign bits."""
        padded = np.zeros((len(vectors), self.width))
        padded[:, : vectors.shape[1]] = vectors
        # Probes step to the next best axes; a step further down one list leaves fewer for the others.
        steps = np.array([s for s in product(range(self.probes), repeat=self.axes) if np.prod(np.add(s, 1)) <= self.probes])
        names, bits = [], []
        for number, table in enumerate(self.signs):
            name, loss = np.zeros((len(padded), len(steps)), np.uint64), np.zeros((len(padded), len(steps)))
            for turns, step in zip(table, steps.T, strict=True):
                turned = padded
                for signs in turns:
                    turned = hadamard(turned * signs)
                size = np.abs(turned)
                best = np.argsort(-size, axis=1, kind="stable")[:, : self.probes]
                side = 2 * best + (np.take_along_axis(turned, best, 1) < 0)
                size = np.take_along_axis(size, best, 1)
                name = mix(name + side[:, step].astype(np.uint64) + np.uint64(1))
                loss += (size[:, :1] - size)[:, step] ** 2
            nearest = np.argsort(loss, axis=1, kind="stable")[:, : self.probes]
            own = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(len(self.signs)) + np.uint64(number))
            names.append(mix(np.take_along_axis(name, nearest, 1) ^ own[:, None]).view(np.int64))
            if len(bits) < 2:
                bits.append(np.packbits(turned[:, :64] > 0, axis=1).view(np.int64)[:, 0])
        return np.stack(names, 1), np.stack(bits, 1)


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1."""
    out = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    out = out / np.abs(out).max(axis=1, keepdims=True)  # keeps squares finite
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def meeting_bucket(mine: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The bucket in which each pair counts: the lowest shared one of the first table with any.

    A bucket is shared if it is the own one of at least one of the two.
    """
    none = np.iinfo(np.int64).max
    found = np.full(len(mine), none)
    for table in range(mine.shape[1]):
        a, b = mine[:, table], other[:, table]
        shared = np.minimum(
            np.where((b == a[:, :1]).any(1), a[:, 0], none), np.where((a == b[:, :1]).any(1), b[:, 0], none)
        )
        found = np.where(found == none, shared, found)
    return found


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row the smallest id among the rows that links connect it with."""
    low = ids.copy()
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        if (low == before).all():
            return low


def near_classes(classes: DataFrame, tables: CrossPolytopeTables, width: int, min_cosine: float) -> DataFrame:
    """``key_a, key_b, class_id, links, anchor``: partial sums of links, and a class connected with this one.

    ``classes`` has ``key_a, key_b, class_id, copies, label, vector``; all vectors have the same width.
    """
    spark = classes.sparkSession
    shared = spark.sparkContext.broadcast(tables)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                names, bits = shared.value.buckets(unit_vectors(batch.column("vector"), width), batch.column("label").to_numpy())
                rows = np.repeat(np.arange(len(names)), names[0].size)
                own = np.zeros(names.shape, bool)
                own[:, :, 0] = True
                columns = [pa.array(names.ravel()), pa.array(own.ravel())]
                columns += [batch.column(k).take(pa.array(rows)) for k in CLASS] + [pa.array(bits[rows, i]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "own", *CLASS, "bits_a", "bits_b"])

    folder = new_work_folder(spark, "near-vectors")
    classes.select(*CLASS, "label", "vector").mapInArrow(
        post, "bucket long, own boolean, key_a long, key_b long, bits_a long, bits_b long"
    ).write.parquet(folder)
    posted = spark.read.parquet(folder)
    one, two = posted.alias("one"), posted.alias("two")
    differing = sum(F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}"))) for c in ("bits_a", "bits_b"))
    other = (F.col("one.key_a") != F.col("two.key_a")) | (F.col("one.key_b") != F.col("two.key_b"))
    near = (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.own") | F.col("two.own")) & other & (differing <= MOST_BITS)
    # Ends at the first near class, so a crowd of near vectors is not paired up here.
    company = one.join(two, near, "left_semi").select("bucket", *CLASS).checkpoint()

    # Crowded buckets: every class takes one of so many slices, and every two slices meet in one group.
    crowds = company.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    crowds = crowds.where(F.col("slices") > 1)
    mine = F.pmod(F.xxhash64(*CLASS), F.col("slices")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(F.least(k, mine).alias("low"), F.greatest(k, mine).alias("high"))
    )
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    dealt = (
        company.join(crowds, "bucket", "left")
        .withColumn("slice", F.coalesce(mine, F.lit(0)))
        .withColumn("meeting", F.explode(F.coalesce(meetings, alone)))
        .select("bucket", "meeting.low", "meeting.high", "slice", *CLASS)
    )
    group = ["bucket", "low", "high"]
    met = dealt.join(classes, CLASS).repartition(*group).sortWithinPartitions(*group)

    def compare(batch: pa.Table) -> pa.RecordBatch:
        """Links within each group of a sorted run of whole groups."""
        bucket, low, high, part, ids, copies, label = (
            batch.column(c).to_numpy() for c in ("bucket", "low", "high", "slice", "class_id", "copies", "label")
        )
        vectors = unit_vectors(batch.column("vector").combine_chunks(), width)
        names, _ = shared.value.buckets(vectors, label)
        number = np.cumsum(np.concatenate([[0], (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)]))
        links, ends = np.zeros(len(ids), np.int64), []
        apart, first = 1, np.arange(len(ids) - 1)
        while len(first):  # neighbours in the run first, then those two rows apart, and so on
            second = first + apart
            first, second = (x[number[first] == number[second]] for x in (first, second))
            # Classes of one slice meet where that slice meets itself.
            wanted = ((part[first] != part[second]) | (low[first] == high[first])) & (label[first] == label[second])
            a, b = first[wanted], second[wanted]
            close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
            a, b = a[close], b[close]
            here = meeting_bucket(names[a], names[b]) == bucket[a]
            a, b = a[here], b[here]
            links[a] += copies[b]
            links[b] += copies[a]
            ends.append((a, b))
            apart += 1
            first = first[first + apart < len(ids)]
        a, b = (np.concatenate(x) for x in zip(*ends, strict=True)) if ends else (np.zeros(0, np.int64),) * 2
        found = pa.array(np.flatnonzero(links))
        columns = [*(batch.column(c).combine_chunks() for c in (*CLASS, "class_id")), pa.array(links), pa.array(smallest_linked(ids, a, b))]
        return pa.RecordBatch.from_arrays([c.take(found) for c in columns], [*CLASS, "class_id", "links", "anchor"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                waiting.append(whole.slice(start, SLICE))
                if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                    # The last group may go on in the next batch.
                    run = pa.Table.from_batches(waiting)
                    last = [run.column(c)[-1].as_py() for c in group]
                    same = np.logical_and.reduce([run.column(c).to_numpy() == v for c, v in zip(group, last, strict=True)])
                    border = int(np.argmax(same))
                    if border:
                        yield compare(run.slice(0, border))
                        waiting = run.slice(border).to_batches()
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return met.mapInArrow(verify, "key_a long, key_b long, class_id long, links long, anchor long")


def group_near_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors with the same label and a cosine of ``min_cosine`` or more are linked. ``n_links`` counts
    the others linked directly, ``component_id`` is the smallest id reachable by links, and ``kept`` is
    true where that is the vector's own. Vectors without a label, null or zero ones and those with null
    or non-finite components link with nothing; so do vectors of different lengths. Every repeated row
    is a vector of its own for ``n_links``, while rows with the same id share a component.

    Hashing finds a link of exactly 0.98 with a chance of over 99.9 %, closer ones almost surely.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    x = F.col(vector_column)
    usable = F.col(label_column).isNotNull() & F.exists(x, lambda v: v != 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    )
    named = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).cast("long").alias("label"), x.alias("vector"), usable.alias("usable"))
    # Copies are first gathered in up to 256 parts, so that no task gets all copies of a common vector.
    keyed = named.withColumns({
        "key_a": F.when(F.col("usable"), F.xxhash64("label", "vector")),
        "key_b": F.when(F.col("usable"), F.xxhash64("vector", "label")),
        "part": F.pmod(F.xxhash64("vec_id"), F.lit(256)),
    })
    parts = keyed.where("usable").groupBy(*CLASS, "part").agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    folder = new_work_folder(spark, "vector-classes")
    parts.groupBy(*CLASS).agg(
        F.min("class_id").alias("class_id"), F.sum("copies").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).write.parquet(folder)
    classes = spark.read.parquet(folder)
    found = None
    for row in classes.groupBy(F.size("vector").alias("width")).count().collect():  # one row per length of vectors
        axes = 2
        while BUCKET_CLASSES * (2 * row["width"]) ** axes < row["count"]:
            axes += 1
        tables = CrossPolytopeTables(row["width"], axes)
        some = near_classes(classes.where(F.size("vector") == row["width"]), tables, row["width"], min_cosine)
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = spark.createDataFrame([], "key_a long, key_b long, class_id long, links long, anchor long")
    found = found.checkpoint()
    links = found.select(F.col("class_id").alias("src"), F.col("anchor").alias("dst")).where("src != dst").distinct()
    components = connected_components(links.select(F.col("src").alias("node")), links)
    sums = found.groupBy(*CLASS).agg(F.sum("links").alias("links"))
    results = (
        classes.select(*CLASS, "class_id", "copies")
        .join(sums, CLASS, "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            *CLASS,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    of_parts = keyed.where("usable").select(*CLASS, "part").distinct().join(results, CLASS)
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", *CLASS, "part").join(of_parts, [*CLASS, "part"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings below ``root``."""
    return group_near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
