"""Exact top-k search by inner product over an index of pivot distances.

One more coordinate gives all vectors the same length, so that the highest product belongs to
the nearest vector. Every vector is keyed by its nearest pivot and its distance from it; sorted
by this key, the index is a sequence of blocks, each an annulus around one pivot.

A query first searches the annulus it lies in, which bounds its result. The triangle inequality
then tells which other annuli can hold anything better; only those are visited. Products are
computed for a block of vectors and a block of queries at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.session import ensure_checkpoint_dir

TOP = 20
PIVOTS = 64
BLOCK_ROWS = 1024
# A block is searched for so many queries at once, or a few more; for further ones it is copied.
QUERIES_TOGETHER = 4096
QUERY_EVERY = 20
SCALE = 64


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``; unusable vectors are left out."""
    x = F.col(vector_column)
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & ~unusable).select(
        F.col(id_column).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class PivotSpace:
    """Distances from pivots after all vectors got the same length."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest, self.pivots, self.width = longest, pivots, pivots.shape[1]
        self.pivot_extra = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def distances(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Distance of every vector from every pivot. A query's additional coordinate is 0."""
        squares = (vectors**2).sum(1)
        extra = np.zeros(len(vectors)) if as_queries else np.sqrt(np.maximum(self.longest - squares, 0))
        products = vectors @ self.pivots.T + np.outer(extra, self.pivot_extra)
        return np.sqrt(np.maximum((squares + extra**2)[:, None] + self.longest - 2 * products, 0))


def best_of(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``top`` best columns of each row, ties to smaller ids, without the row's own id."""
    for row, query in zip(scores, own, strict=True):
        row = np.where(ids == query, -np.inf, row)
        if len(row) > top:
            least = np.partition(row, -top)[-top]
            some = np.flatnonzero(row >= least)
        else:
            some = np.arange(len(row))
        some = some[np.lexsort((ids[some], -row[some]))][:top]
        some = some[np.isfinite(row[some])]
        yield ids[some], row[some]


def nearest_vectors(
    vectors: DataFrame,
    is_query,
    top: int = TOP,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` highest products of each query with other rows.

    ``is_query`` is a condition on ``vec_id``. Components are scaled and floored, so scores are
    whole and exact; equal scores go to the smaller id. Null vectors and those with null or
    non-finite components take no part. A repeated id is never its own neighbour.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    items = whole_vectors(vectors, id_column, vector_column, scale).checkpoint()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    extent = items.agg(F.max(squares).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    sample = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    width = extent["width"] or 1
    space = spark.sparkContext.broadcast(
        PivotSpace(np.unique(matrix(sample.column("vector").combine_chunks(), width), axis=0), extent["longest"] or 0.0)
    )

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = space.value.distances(matrix(batch.column(1), width), False)
            nearest = away.argmin(1) if len(away) else np.zeros(0, np.int64)
            columns = [*batch.columns, pa.array(nearest), pa.array(away[np.arange(len(away)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "away"])

    keyed = items.mapInArrow(key, "vec_id long, vector array<double>, pivot long, away double").checkpoint()
    index = (
        keyed.repartitionByRange("pivot", "away", "vec_id")
        .sortWithinPartitions("pivot", "away", "vec_id")
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("block", F.concat_ws("-", "pivot", F.floor(F.col("_row") / BLOCK_ROWS)))
        .withColumn("is_query", is_query)
        .checkpoint()
    )
    annuli = index.groupBy("block").agg(F.first("pivot").alias("pivot"), F.min("away").alias("inner"), F.max("away").alias("outer"))
    # One row for every BLOCK_ROWS vectors.
    edges = annuli.orderBy("block").toArrow()
    names = edges.column("block").to_pylist()
    shared = spark.sparkContext.broadcast((names, *(edges.column(c).to_numpy() for c in ("pivot", "inner", "outer"))))

    def home(key: tuple, table: pa.Table) -> pa.Table:
        """The queries of one block with the last of their best results there, sent to every annulus that can beat it."""
        blocks, pivot, inner, outer = shared.value
        ids, found = table.column("vec_id").to_numpy(), table.column("is_query").to_numpy()
        rows = matrix(table.column("vector").combine_chunks(), width)
        queries, own = rows[found], ids[found]
        least = np.full(len(own), -np.inf)
        for i, (_, scores) in enumerate(best_of(queries @ rows.T, ids, own, top)):
            if len(scores) == top:
                least[i] = scores[-1]
        away = space.value.distances(queries, True)[:, pivot]
        gap = np.maximum(0, np.maximum(away - outer, inner - away))
        possible = ((queries**2).sum(1)[:, None] + space.value.longest - gap**2) / 2
        query, block = np.nonzero(possible + 1e-6 * (1 + np.abs(possible)) >= least[:, None])
        order = np.argsort(block, kind="stable")
        query, block = query[order], block[order]
        starts = np.flatnonzero(np.diff(np.append(-1, block)))
        borders = pa.array(np.append(starts, len(block)).astype(np.int32))
        flat = pa.array(queries[query].ravel())
        return pa.table({
            "home": pa.array([key[0].as_py()] * len(starts), pa.string()),
            "block": pa.array([blocks[b] for b in block[starts]], pa.string()),
            "queries": pa.ListArray.from_arrays(borders, pa.array(own[query])),
            "least": pa.ListArray.from_arrays(borders, pa.array(least[query])),
            "wanted": pa.ListArray.from_arrays(pa.array(borders.to_numpy() * width, pa.int32()), flat),
        })

    def visit(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of one annulus for every query sent to it."""
        ids = left.column("vec_id").to_numpy()
        rows = matrix(left.column("vector").combine_chunks(), width).T
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for i in range(right.num_rows):
            own, least, wanted = (np.array(right.column(c)[i].values) for c in ("queries", "least", "wanted"))
            found = best_of(wanted.reshape(-1, width) @ rows, ids, own, top)
            for query, limit, (near, scores) in zip(own, least, found, strict=True):
                good = scores >= limit
                out.append((np.full(good.sum(), query), near[good], scores[good]))
        query, near, scores = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"query_id": query, "vec_id": near, "score": scores.astype(np.int64)})

    with_queries = index.groupBy("block").agg(F.max("is_query").alias("any")).where("any").select("block")
    sent = index.join(with_queries, "block", "left_semi").select("block", "vec_id", "vector", "is_query").groupBy("block")
    sent = sent.applyInArrow(home, "home string, block string, queries array<long>, least array<double>, wanted array<double>")
    # Queries come in parts of bounded size, and a block is copied only for parts that visit it.
    earlier = F.sum(F.size("queries")).over(Window.partitionBy("block").orderBy("home")) - F.size("queries")
    sent = sent.withColumn("part", F.floor(earlier / QUERIES_TOGETHER)).drop("home").checkpoint()
    found = (
        index.select("block", "vec_id", "vector")
        .join(sent.select(F.col("part").alias("visit"), "block").distinct(), "block")
        .groupBy("visit", "block")
        .cogroup(sent.groupBy("part", "block"))
        .applyInArrow(visit, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def document_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding below ``root``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_EVERY == 0)
