"""The separation of dealer and model parts, against least squares on dummy variables."""

import numpy as np
import pytest

from lotpulse.operators.effects import separate_effects

SCHEMA = "name string, code string, markup decimal(13,2)"


def least_squares(rows):
    """Dealer parts from one dense least-squares problem, shifted per connected group."""
    dealers, models = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(dealers) + len(models)))
    for i, (dealer, model, _) in enumerate(rows):
        x[i, dealers.index(dealer)] = x[i, len(dealers) + models.index(model)] = 1
    parts = np.linalg.lstsq(x, np.array([r[2] for r in rows], float), rcond=None)[0]
    group = {d: d for d in dealers}
    changed = True
    while changed:
        before = dict(group)
        for model in models:
            low = min(group[d] for d, m, _ in rows if m == model)
            group |= {d: low for d, m, _ in rows if m == model}
        changed = group != before
    out = {}
    for dealer in dealers:
        shift = np.mean([parts[len(dealers) + models.index(m)] for d, m, _ in rows if group[d] == group[dealer]])
        own = [v for d, _, v in rows if d == dealer]
        out[dealer] = (group[dealer], len(own), pytest.approx(np.mean(own)), pytest.approx(parts[dealers.index(dealer)] + shift, abs=1e-3))
    return out


def separated(spark, rows):
    frame = spark.createDataFrame([(d, m, None if v is None else f"{v:.2f}") for d, m, v in rows], "name string, code string, markup string")
    found = separate_effects(frame.withColumn("markup", frame["markup"].cast("decimal(13,2)")), "name", "code", "markup")
    return {r.dealer: (r.comparable_group, r.rows, r.average, r.adjusted) for r in found.collect()}


def test_parts_equal_least_squares_in_every_group(spark):
    rng = np.random.default_rng(8)
    rows = [(f"D{rng.integers(12):02}", f"M{rng.integers(6)}", round(float(rng.normal(500, 400)), 2)) for _ in range(150)]
    # A chain in which neighbours share one model, a dealer with a model of its own, and repeated rows.
    rows += [(f"E{i:02}", f"N{i + k:02}", 100.0 * i + k) for i in range(10) for k in (0, 1)]
    rows += [("Z", "only", 70.0), ("Z", "only", 70.0), ("Z", "only", 100.0)]
    assert separated(spark, [*rows, (None, "M1", 5.0), ("D01", None, 5.0), ("D01", "M1", None)]) == least_squares(rows)


def test_planted_parts_are_found(spark):
    dealer, model = {"fair": 0.0, "dear": 900.0}, {"small": -200.0, "large": 600.0}
    # Each sells mostly what the other does not, so plain averages mislead.
    rows = [("fair", "large", 0)] * 9 + [("fair", "small", 0)] + [("dear", "small", 0)] * 9 + [("dear", "large", 0)]
    found = separated(spark, [(d, m, dealer[d] + model[m]) for d, m, _ in rows])
    assert found["dear"][2] - found["fair"][2] == pytest.approx(260)
    assert found["dear"][3] - found["fair"][3] == pytest.approx(900)


def test_without_rows_there_are_no_dealers(spark):
    assert separate_effects(spark.createDataFrame([], SCHEMA), "name", "code", "markup").count() == 0
