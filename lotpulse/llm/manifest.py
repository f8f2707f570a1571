"""A tamper-evident manifest of a corpus: hash trees over all documents, and proofs for each.

Every document is a leaf. The leaves of one source, in order of their ids, form a tree in which
each run of 16 nodes is hashed into its parent; the trees' roots form one more tree, whose root
stands for the corpus. A document is proven by the other nodes of the runs on its way up: with
them, its hash folds to the root only if no field has changed.

Trees are stored in blocks, the aligned subtrees over 4,096 nodes, one row each. The roots of a
tree's blocks are the nodes of the next tier of blocks, until one block is left. Within a block
the nodes lie in van Emde Boas order: the tree is split at half its height, the upper part comes
first, then the lower parts one by one, each laid out in the same way. A node and its children
therefore lie close together on any scale of memory, and places follow from arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotpulse.llm.numbering import with_positions
from lotpulse.session import new_work_folder

FANOUT = 16
BLOCK_HEIGHT = 3
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@lru_cache
def layout(levels: int) -> list[np.ndarray]:
    """Places of the nodes of a full tree with so many levels, from the root's level down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    subtree = sum(map(len, lower))
    starts = sum(map(len, upper)) + subtree * np.arange(FANOUT ** (levels // 2))
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def height_over(nodes: int, highest: int) -> int:
    """Levels of hashing in a block of a tree with so many nodes: until one is left, or the block's height."""
    height = 0
    while height < highest and FANOUT**height < nodes:
        height += 1
    return height


class Block:
    """One stored subtree: digests of 32 bytes, each at its node's place."""

    def __init__(self, height: int, leaves: int, nodes: bytes | bytearray):
        self.places = layout(height + 1)[::-1]  # from the leaves up
        self.height, self.leaves, self.nodes = height, leaves, nodes

    @classmethod
    def over(cls, height: int, digests: list[bytes]) -> Block:
        """The subtree over some leaves, hashed level by level."""
        block = cls(height, len(digests), bytearray(DIGEST * sum(map(len, layout(height + 1)))))
        for level in range(height + 1):
            for place, digest in zip(block.places[level][: len(digests)].tolist(), digests, strict=True):
                block.nodes[place * DIGEST : (place + 1) * DIGEST] = digest
            if level < height:
                width = block.width(level + 1)
                digests = [sha256("".join(block.run(level, i)).encode()).digest() for i in range(width)]
        return block

    def width(self, level: int) -> int:
        """How many nodes a level has."""
        return -(-self.leaves // FANOUT**level)

    def run(self, level: int, number: int) -> list[str]:
        """The digests of one run of siblings, as hex text."""
        end = min((number + 1) * FANOUT, self.width(level))
        places = self.places[level][number * FANOUT : end]
        return [self.nodes[p * DIGEST : (p + 1) * DIGEST].hex() for p in places.tolist()]

    def root(self) -> bytes:
        return bytes(self.nodes[:DIGEST])

    def proofs(self, above: list[str]) -> Iterator[tuple[int, list[str]]]:
        """Each leaf with the siblings before and after it, level by level, followed by ``above``."""
        rest: dict[tuple[int, int], list[str]] = {(self.height, 0): above}

        def way(level: int, i: int) -> list[str]:
            if (level, i) not in rest:
                run, at = self.run(level, i // FANOUT), i % FANOUT
                steps = ["".join(run[:at]), "".join(run[at + 1 :]), *way(level + 1, i // FANOUT)]
                if level == 0:
                    return steps
                rest[level, i] = steps
            return rest[level, i]

        for leaf in range(self.leaves):
            yield leaf, way(0, leaf)


@dataclass
class Forest:
    """Stored blocks of many trees, tier by tier, and every tree's root with the tier it was reached in."""

    tiers: list[DataFrame]
    roots: DataFrame
    height: int


def map_rows(rows: DataFrame, function: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``function`` yields for each row; made for rows that stand for thousands of nodes."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = zip(*function(batch.slice(i, 1).to_pylist()[0]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types)

    return rows.mapInArrow(run, schema)


def plant(nodes: DataFrame, folder: str, height: int = BLOCK_HEIGHT) -> Forest:
    """Hash trees over ``tree, position, digest, item``, stored below ``folder``.

    Positions count from 0 within each tree. A tier holds 4,096 times as many nodes as the next, so
    even the largest corpus takes a handful of tiers.
    """
    spark = nodes.sparkSession
    block_nodes = FANOUT**height

    def hashed(row: dict) -> Iterator[tuple]:
        block = Block.over(height_over(row["total"], height), row["digests"])
        yield row["tree"], row["block"], row["total"], bytes(block.nodes), block.root()

    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
    tiers, roots = [], []
    while True:
        path = f"{folder}/tier-{len(tiers)}"
        members = F.array_sort(F.collect_list(F.struct("position", "digest", "item")))
        grouped = nodes.groupBy("tree", F.floor(F.col("position") / block_nodes).alias("block")).agg(members.alias("members"))
        grouped.join(sizes, "tree").write.parquet(f"{path}-members")
        stored = spark.read.parquet(f"{path}-members")
        built = map_rows(
            stored.select("tree", "block", "total", F.col("members.digest").alias("digests")),
            hashed,
            "tree string, block long, total long, nodes binary, root binary",
        )
        built.write.parquet(path)
        blocks = spark.read.parquet(path)
        tiers.append(blocks.join(stored.select("tree", "block", F.col("members.item").alias("items")), ["tree", "block"]))
        single = F.col("total") <= block_nodes
        roots.append(blocks.where(single).select("tree", F.lit(len(roots)).alias("tier"), F.col("root").alias("digest")))
        nodes = blocks.where(~single).select("tree", F.col("block").alias("position"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("item"))
        sizes = blocks.where(~single).select("tree", F.ceil(F.col("total") / block_nodes).alias("total")).distinct()
        if sizes.isEmpty():
            return Forest(tiers, reduce(DataFrame.unionByName, roots), height)


def ways_up(forest: Forest, above: DataFrame) -> DataFrame:
    """The lowest tier's blocks with ``above``: the siblings on the way from each block's root to the top.

    The given ``above`` has one row ``tree, above`` for each tree, the way from its root on.
    """
    height = forest.height

    def descend(row: dict) -> Iterator[tuple]:
        block = Block(height_over(row["total"], height), len(row["items"]), row["nodes"])
        for leaf, way in block.proofs(row["above"]):
            yield row["tree"], row["block"] * FANOUT**height + leaf, way

    from_roots = forest.roots.join(above, "tree").select("tier", "tree", F.lit(0).cast("long").alias("block"), "above")
    below = None
    for tier in reversed(range(len(forest.tiers))):
        ways = from_roots.where(F.col("tier") == tier).drop("tier")
        ways = ways if below is None else ways.unionByName(below)
        blocks = forest.tiers[tier].join(ways, ["tree", "block"])
        if tier:
            below = map_rows(blocks, descend, "tree string, block long, above array<string>")
    return blocks


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 over fields with their lengths, so that no two different rows read the same."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def corpus_proofs(
    docs: DataFrame,
    received: dict[str, str] | None = None,
    fields: tuple[str, ...] = FIELDS,
    id_column: str = "doc_id",
    source_column: str = "source",
    height: int = BLOCK_HEIGHT,
) -> DataFrame:
    """The manifest's hashes for every document, and whether the document as received still fits them.

    ``received`` names, for fields that went through other hands, the column with the value that came
    back. ``leaf``, ``subroot`` (of the source's tree), ``root`` and ``proof_sha256`` (a digest of the
    proof's siblings) belong to the original; ``folded_root`` is what the received document folds to,
    and ``verified`` tells if that is ``root``.

    Documents without a source form their own tree, which comes first; one without an id comes first
    in its tree. Repeated rows are leaves of their own, each with its own proof. ``height`` is that of
    the stored blocks; it changes how the trees are stored, not the hashes.
    """
    spark = docs.sparkSession
    received = received or {}
    folder = new_work_folder(spark, "manifest")
    # Sources in bytewise order, with the missing one before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    docs.select(
        F.col(id_column).alias("doc_id"),
        tree.alias("tree"),
        leaf_hash([F.col(f) for f in fields]).alias("digest"),
        leaf_hash([F.col(received.get(f, f)) for f in fields]).alias("seen"),
    ).write.parquet(f"{folder}/leaves")
    leaves = with_positions(spark.read.parquet(f"{folder}/leaves"), ["tree"], ["doc_id", "digest", "seen"])
    forest = plant(leaves.withColumn("item", F.struct("doc_id", "seen")), f"{folder}/documents", height)

    subroots = with_positions(forest.roots.select("tree", "digest"), [], ["tree"])
    top = plant(
        subroots.select(F.lit("").alias("tree"), "position", "digest", F.col("tree").alias("item")), f"{folder}/sources", height
    )
    roots = top.roots.select("digest").take(1)
    root = roots[0]["digest"].hex() if roots else ""

    def of_sources(row: dict) -> Iterator[tuple]:
        block = Block(height_over(row["total"], height), len(row["items"]), row["nodes"])
        for leaf, way in block.proofs(row["above"]):
            yield row["items"][leaf], way

    nothing = top.roots.select("tree", F.array().cast("array<string>").alias("above"))
    above = map_rows(ways_up(top, nothing), of_sources, "tree string, above array<string>")

    def prove(row: dict) -> Iterator[tuple]:
        block = Block(height_over(row["total"], height), len(row["items"]), row["nodes"])
        subroot = row["subroot"].hex()
        for leaf, way in block.proofs(row["above"]):
            place = int(block.places[0][leaf]) * DIGEST
            folded = row["items"][leaf]["seen"].hex()
            for before, after in zip(way[::2], way[1::2], strict=True):
                folded = sha256((before + folded + after).encode()).hexdigest()
            proof = sha256("".join(way).encode()).hexdigest()
            own = row["nodes"][place : place + DIGEST].hex()
            yield row["items"][leaf]["doc_id"], own, subroot, root, proof, folded, folded == root

    blocks = ways_up(forest, above).join(forest.roots.select("tree", F.col("digest").alias("subroot")), "tree")
    columns = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return map_rows(blocks, prove, f"doc_id {dict(leaves.dtypes)['doc_id']}, {columns}")
