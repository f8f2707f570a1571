import numpy as np
import pytest
from pyspark.sql import functions as F

from lotpulse.llm import vector_search
from lotpulse.llm.vector_search import nearest_vectors


def plain_search(rows, every, top):
    """All products, one query at a time."""
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    found = set()
    for q, x in usable.items():
        if q % every == 0:
            scores = sorted((-int(x @ y), i) for i, y in usable.items() if i != q)
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:top])}
    return found


@pytest.mark.parametrize(("block_rows", "together"), [(50, 4096), (10, 30)])
def test_results_equal_a_search_over_all_rows(spark, monkeypatch, block_rows, together):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_search, "QUERIES_TOGETHER", together)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.2 * rng.normal(size=8)).tolist()) for i in range(700)]
    rows += [(700 + i, [0.5] * 8) for i in range(200)]
    rows += [(900, None), (905, [None] + [0.1] * 7), (910, [float("nan")] * 8), (915, [float("inf")] * 8), (920, [0.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in nearest_vectors(frame, F.col("vec_id") % 5 == 0, top=7).collect()}
    assert got == plain_search(rows, 5, 7)


def test_few_rows_and_an_empty_table(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
