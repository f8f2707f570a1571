import numpy as np
import pytest

from lotpulse.llm import embedding_duplicates
from lotpulse.llm.embedding_duplicates import CrossPolytopeTables, group_near_vectors, hadamard, meeting_bucket

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_groups(rows, min_cosine=0.98):
    """All cosines within each label, and components by repeated minima."""
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, low = {}, {i: i for i, _, _ in rows}
    pairs = []
    for label in {u[2] for u in usable}:
        some = [u for u in usable if u[2] == label]
        unit = np.array([v / np.linalg.norm(v) for _, v, _ in some])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1)), strict=True):
            pairs.append((some[a][0], some[b][0]))
    for a, b in pairs:
        links[a], links[b] = links.get(a, 0) + 1, links.get(b, 0) + 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {(i, links.get(i, 0), low[i], low[i] == i) for i, _, _ in rows}


def near(rng, vector, cosine):
    """A vector at exactly this cosine."""
    side = rng.normal(size=len(vector))
    side -= side @ vector / (vector @ vector) * vector
    return cosine * vector / np.linalg.norm(vector) + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


@pytest.mark.parametrize("slice_rows", [1024, 40])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(embedding_duplicates, "SLICE", slice_rows)
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(300, 32)))
    vectors += [near(rng, vectors[i], c) for i in range(60) for c in (0.985, 0.975, 0.999)]
    vectors += [near(rng, vectors[0], 0.993) for _ in range(150)]  # a crowd of near vectors
    vectors += [vectors[1]] * 30 + [3 * vectors[1]] * 2
    rows = [(i, v.tolist(), int(i % 40 == 7)) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan")] * 32, 1), (1003, [None] + [1.0] * 31, 1), (1004, vectors[1].tolist(), None), (1005, [], 1)]
    rng.shuffle(rows)
    rows = [(int(i), v, None if label is None else int(label)) for i, v, label in rows]
    assert {tuple(r) for r in group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == plain_groups(rows)


@pytest.mark.parametrize("width", [3, 64, 768])
@pytest.mark.parametrize("axes", [2, 3])
def test_links_at_the_limit_share_a_bucket(width, axes):
    rng = np.random.default_rng(4)
    ones = rng.normal(size=(4000, width))
    ones /= np.linalg.norm(ones, axis=1, keepdims=True)
    twos = np.array([near(rng, v, 0.98) for v in ones])
    tables, labels = CrossPolytopeTables(width, axes), np.zeros(len(ones), np.int64)
    (a, one), (b, two) = tables.buckets(ones, labels), tables.buckets(twos, labels)
    found = meeting_bucket(a, b) != np.iinfo(np.int64).max
    found &= np.bitwise_count((one ^ two).view(np.uint64)).sum(1) <= embedding_duplicates.MOST_BITS
    assert found.mean() > 0.99


def test_the_transform_keeps_lengths_and_undoes_itself():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x)
    assert np.allclose((hadamard(x) ** 2).sum(1), (x**2).sum(1))


def test_other_lengths_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (3, [1.0, 0.01], 1), (None, [0.0, 1.0], 1)]
    got = {tuple(r) for r in group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2, 1, True), (2, 0, 2, True), (3, 2, 1, False), (None, 0, None, True)}
    assert group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
