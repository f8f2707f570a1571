"""Near-duplicate detection: groups of documents whose word shingles overlap almost wholly.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a threshold;
linked documents form groups. Equal sets are merged first, so exact copies cost one entry.

1. Every set gets a MinHash signature. Sets are posted under their (coordinate, value) pairs.
   Sets of similarity ``t`` agree in about ``t`` of the coordinates, so they share one of the
   rarest ``COORDINATES - MATCHES + 1`` pairs of each; only those are posted, and frequent
   pairs, such as those of a common passage, are skipped. Sets that collide nowhere are done.
2. The sets left are posted under their rarest shingles. The place at which two sets share their
   first rare shingle bounds their overlap, which rules out most pairs without looking at them.
   A list first pairs its members with one hub only; what is still apart afterwards is paired
   across groups. A group of any size therefore costs about one pair per member.
3. A pair needs ``MATCHES`` equal coordinates and is then confirmed on the full sets.

A linked pair is missed only if it has fewer than ``MATCHES`` equal coordinates: once in 30,000
pairs at exactly 0.8, and less often above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.text_blocks import blocks, map_texts, mix, range_hashes, text_slices
from lotpulse.operators.graphs import connected_components
from lotpulse.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
COORDINATES = 32
MATCHES = 16
MARK_BITS = 25
NEIGHBOURS = 64

_SEEDS = mix(np.arange(2 * COORDINATES)).reshape(2, -1) | np.uint64(1)


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one text after another, and each text's number.

    A text with fewer words than a shingle has its whole sequence of words as its only shingle.
    """
    sets = []
    for _, block in blocks(texts):
        starts, ends = block.words()
        hashes = range_hashes(block.lower_ascii(), starts, ends)
        first = np.searchsorted(starts, block.starts)
        n = np.searchsorted(starts, block.ends) - first
        at = np.arange(max(0, len(hashes) - words + 1))
        shingles = range_hashes(hashes, at, at + words * (len(at) > 0))
        short = range_hashes(hashes, first, first + np.minimum(n, words)) if len(hashes) else None
        for i, (a, k) in enumerate(zip(first.tolist(), n.tolist(), strict=True)):
            sets.append(np.unique(shingles[a : a + k - words + 1]) if k >= words else short[i : i + 1] if k else shingles[:0])
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash values, one row per set; an empty set has zeros."""
    out = np.zeros((len(sizes), COORDINATES), np.int32)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        for k in range(COORDINATES):
            values = (shingles ^ _SEEDS[0, k]) * _SEEDS[1, k] >> np.uint64(33)
            out[full, k] = np.minimum.reduceat(values, starts)
    return out


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def rare_items(sets: DataFrame, items: DataFrame, size, last_place, *more: str) -> DataFrame:
    """``key, n, alone, rare`` and the columns ``more`` of ``sets``: each set's rarest items, up to ``last_place`` in order of rarity.

    ``items`` has a row ``key, item`` for every item of a set and ``size`` is their number. Items that only
    one set has come first; these ``alone`` take places but are left out of the array ``rare``.
    """
    # Both the counts and the join read one exchange, so the items are moved once. Without nulls to
    # leave out, neither side gets a filter of its own, which would make two exchanges of it.
    single = items.where("key IS NOT NULL AND item IS NOT NULL").repartition("item")
    counts = single.groupBy("item").agg(F.count("key").alias("sets"), F.min("key").alias("a"), F.max("key").alias("b"))
    shared = single.join(counts.where("a != b").select("item", "sets"), "item")
    return (
        shared.groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("common"))
        .join(sets.select("key", size.alias("n"), *more), "key")
        .select("key", "n", *more, (F.col("n") - F.size("common")).alias("alone"), "common")
        .where(F.col("alone") <= last_place)
        .withColumn("common", F.slice("common", 1, (last_place - F.col("alone") + 1).cast("int")))
        .select("key", "n", *more, "alone", F.col("common.item").alias("rare"))
    )


def postings_of(ranked: DataFrame, *more: str) -> DataFrame:
    """``item, key, n, place`` and the columns ``more``: each set of :func:`rare_items` under each of its rare items."""
    return ranked.select("key", "n", "alone", *more, F.posexplode("rare").alias("at", "item")).select(
        "item", "key", "n", (F.col("alone") + F.col("at")).alias("place"), *more
    )


def colliding_sets(classes: DataFrame) -> DataFrame:
    """The ``key`` of every set that agrees with another one in ``MATCHES`` coordinates.

    Collisions are counted on the first byte of each value, between neighbours in a posting
    list. The members of a list longer than ``NEIGHBOURS`` all count as colliding.
    """
    values = classes.select("key", F.posexplode("signature").alias("at", "value"))
    pairs = values.select("key", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("item"))
    prints = classes.withColumn("prints", F.transform("signature", lambda value: value.bitwiseAND(127).cast("byte")))
    postings = postings_of(rare_items(prints, pairs, F.lit(COORDINATES), F.lit(COORDINATES - MATCHES), "prints"), "prints")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, key, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.int8)
        for batch in batches:
            new = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
            item, key = (np.append(old, batch.column(i).to_numpy()) for i, old in enumerate((item, key)))
            seen = np.concatenate([seen, new])
            found = np.zeros(len(item), bool)
            for distance in range(1, NEIGHBOURS + 1):
                at = np.flatnonzero(item[:-distance] == item[distance:])
                if not len(at):
                    break
                if distance < NEIGHBOURS:
                    at = at[(seen[at] == seen[at + distance]).sum(1) >= MATCHES]
                found[at] = found[at + distance] = True
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(key[found]))], ["key"])
            item, key, seen = item[-NEIGHBOURS:], key[-NEIGHBOURS:], seen[-NEIGHBOURS:]

    lists = postings.select("item", "key", "prints").repartition("item").sortWithinPartitions("item")
    return lists.mapInArrow(count, "key long").distinct()


def marks_of(keys: DataFrame) -> np.ndarray:
    """A table of 2^25 flags, 64 to a number, set for the first bits of every ``key``: a filter that lets all of them pass."""
    mark = f"shiftrightunsigned(key, {64 - MARK_BITS})"
    flags = keys.select(F.expr(f"{mark} DIV 64").alias("at"), F.expr(f"shiftleft(1L, int({mark} % 64))").alias("flag"))
    marked = flags.groupBy("at").agg(F.bit_or("flag").alias("flags")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    marks[marked.column("at").to_numpy()] = marked.column("flags").to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mark = keys.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return (marks[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def full_sets(docs: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``key, n, signature, shingles`` of the sets named in ``keys``.

    A table of flags stops most other sets where they are read, and a join stops the rest, however many there are.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(marks_of(keys))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, 0):
                shingles, sizes = shingle_sets(texts, words)
                keys = set_keys(shingles, sizes)
                keep = is_marked(wanted.value, keys) & (sizes > 0)
                shingles, sizes, keys = shingles[np.repeat(keep, sizes)], sizes[keep], keys[keep]
                found = signatures(shingles, sizes)
                lists = [_lists(found.ravel(), np.full(len(keys), COORDINATES)), _lists(shingles.view(np.int64), sizes)]
                columns = [pa.array(keys), pa.array(sizes), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "signature", "shingles"])

    found = docs.select("text").mapInArrow(scan, "key long, n long, signature array<int>, shingles array<long>")
    return found.join(keys, "key", "left_semi").groupBy("key").agg(*(F.first(c).alias(c) for c in ("n", "signature", "shingles")))


def _can_reach(a: str, b: str, min_percent: int):
    """Whether two sets can reach the threshold if their first common shingle has these places."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return 100 * most >= min_percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def _with_ends(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with ``columns`` of both their sets, named ``src_...`` and ``dst_...``."""
    for end in ("src", "dst"):
        pairs = pairs.join(sets.select(F.col("key").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
    return pairs


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``src, dst`` that agree in enough coordinates and whose full sets reach the threshold.

    The signatures are compared first, so full sets are moved only for pairs that agree there.
    """
    matches = F.size(F.filter(F.zip_with("src_signature", "dst_signature", lambda x, y: x == y), lambda same: same))
    alike = _with_ends(pairs, sets, "signature").where(matches >= MATCHES).select("src", "dst").checkpoint()
    wanted = sets.sparkSession.sparkContext.broadcast(marks_of(alike.select(F.explode(F.array("src", "dst")).alias("key"))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(wanted.value, batch.column(0).to_numpy())))

    full = sets.select("key", "n", "shingles")
    common = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    return (
        _with_ends(alike, full.mapInArrow(choose, full.schema), "n", "shingles")
        .where(100 * common >= min_percent * (F.col("src_n") + F.col("dst_n") - common))
        .select("src", "dst")
    )


def linked_groups(sets: DataFrame, min_percent: int) -> DataFrame:
    """``node, component`` of every set that is linked with another one."""
    last_place = F.col("n") - F.floor((min_percent * F.col("n") + 99) / 100)
    ranked = rare_items(sets, sets.select("key", F.explode("shingles").alias("item")), F.col("n"), last_place).checkpoint()
    postings = postings_of(ranked)
    hubs = (
        postings.groupBy("item")
        .agg(F.min(F.struct((F.col("place") / F.col("n")).alias("share"), "key", "n", "place")).alias("hub"), F.count("key").alias("members"))
        .where("members > 1")
        .select("item", "hub.key", "hub.n", "hub.place")
        .checkpoint()
    )
    ordered = [F.least("a.key", "b.key").alias("src"), F.greatest("a.key", "b.key").alias("dst")]
    reach = _can_reach("a", "b", min_percent)
    to_hub = postings.alias("a").join(hubs.alias("b"), "item").where((F.col("a.key") != F.col("b.key")) & reach)
    links = confirmed(to_hub.select(*ordered).distinct(), sets, min_percent).checkpoint()
    groups = connected_components(links.select(F.col("src").alias("node")), links)

    # Whatever a hub did not join: members outside the hub's group against every other group of the list.
    group = lambda frame: frame.join(groups, frame["key"] == groups["node"], "left").withColumn(
        "group", F.coalesce("component", "key")
    ).drop("node", "component")
    members = postings_of(group(ranked), "group")
    apart = members.alias("m").join(group(hubs).alias("h"), "item").where("m.group != h.group").select("m.*")
    across = apart.alias("a").join(members.alias("b"), "item").where((F.col("a.group") != F.col("b.group")) & reach)
    more = confirmed(across.select(*ordered).distinct(), sets, min_percent)
    links = links.unionByName(more).checkpoint()
    return connected_components(links.select(F.col("src").alias("node")), links)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id of the row's group and ``kept`` marks that document.
    Texts without words, null ones included, are linked with nothing. Repeated rows are copies
    of each other. A null id names no group: such a row takes its group's smallest other id.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def measure(texts: list[str]) -> dict[str, np.ndarray]:
        shingles, sizes = shingle_sets(texts, shingle_words)
        return {
            "n_shingles": sizes,
            "key": set_keys(shingles, sizes),
            "signature": list(signatures(shingles, sizes)),
        }

    rows = map_texts(docs, id_column, text_column, measure, "n_shingles long, key long, signature array<int>").checkpoint()
    classes = rows.where("n_shingles > 0").groupBy("key").agg(F.first("signature").alias("signature")).checkpoint()
    texts = docs.select(F.col(text_column).alias("text"))
    # Stored, since it is read twice: for the flags and for the join.
    colliding = colliding_sets(classes).checkpoint()
    sets = full_sets(texts, colliding, shingle_words).checkpoint()
    groups = linked_groups(sets, min_percent)

    smallest = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("smallest"))
    named = smallest.join(groups, smallest["key"] == groups["node"], "left").select(
        "key", "smallest", F.coalesce("component", "key").alias("group")
    )
    roots = named.join(groups.select(F.col("component").alias("group")).distinct(), "group", "left_semi")
    roots = roots.groupBy("group").agg(F.min("smallest").alias("root"))
    final = named.join(roots, "group", "left").select("key", F.coalesce("root", "smallest").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.drop("signature")
        .join(final, "key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Repeated rows with the same id and text stay once. Different texts that share an id are different
    documents; rows without an id count as those with the smallest.
    """
    # A document is named by its id and its text, since ids can repeat where sources were merged.
    named = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("of_text")))
    groups = near_duplicates(named, shingle_words, min_percent, id_column="_document")
    kept = groups.where("kept").select(F.col("doc_id").alias("_document")).distinct()
    return named.join(kept, "_document", "left_semi").dropDuplicates(["_document"]).drop("_document")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents below ``root``, on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=2)
