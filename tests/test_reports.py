"""The two new-listing reports on hand-worked snapshots."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lotpulse.operators.snapshots import new_rows

D1, D2, D5 = date(2023, 6, 1), date(2023, 6, 2), date(2023, 6, 5)

# vin -> {date: (dealer name, markup)}; L and M are low-markup dealers, H is not.
CARS = {
    "V1": {D2: ("L", 0), D5: ("L", 0)},
    "V2": {D2: ("H", 2000), D5: ("L", 0)},
    "V3": {D2: ("L", 0), D5: ("M", 0)},
    "V4": {D5: ("L", None)},
    "V5": {D5: ("H", 499)},
    "V6": {D5: ("L", 500)},
    "V7": {D5: ("H", -250)},
    "V8": {D1: ("L", 0), D5: ("L", 0)},
    "V9": {D2: ("L", 0)},
    "V10": {D2: ("L", 900), D5: ("L", 0)},
    None: {D2: ("L", 0), D5: ("L", 0)},
}


@pytest.fixture
def enriched(spark):
    rows = [(d, vin, name, None if m is None else Decimal(m))
            for vin, days in CARS.items() for d, (name, m) in days.items()]
    return spark.createDataFrame(rows, "snapshot_date date, vin string, dealerMarketingName string, markup decimal(13,2)")


@pytest.fixture
def profile(spark):
    return spark.createDataFrame([("L", 10.0), ("M", 499.9), ("H", 500.0)],
                                 "dealerMarketingName string, average_markup double")


vins = st.one_of(st.none(), st.sampled_from(["V1", "V2", "V3", "V1 "]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(vins, max_size=8), st.lists(vins, max_size=8))
def test_new_rows_match_a_plain_model(spark, current, previous):
    cur = spark.createDataFrame([(v, i) for i, v in enumerate(current)], "vin string, i int")
    prev = spark.createDataFrame([(v,) for v in previous], "vin string")
    got = sorted(r["i"] for r in new_rows(cur, prev).collect())
    assert got == [i for i, v in enumerate(current) if v not in previous]
