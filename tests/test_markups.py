"""The recency-first markup sample, its early stop, and the as-of-every-date history."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotpulse.operators import backfill as bf
from lotpulse.operators import markups as mk
from lotpulse.operators.listings import normalize_listings
from tests.frames import landed_frame, priced

DAY = {1: "2023-06-01", 2: "2023-06-02", 3: "2023-06-03"}

# (case, day, dealer name, markups); each markup is one listing, None is unpriced.
SAMPLES = [
    ("fill", 3, "A", [100, 200, 300, 400, 500, 600, 700, 800]),
    ("fill", 3, "B", [0, None]),
    ("fill", 2, "A", [3000, 5000, 4000]),
    ("fill", 2, "B", [1000]),
    ("fill", 2, "C", [499]),
    ("fill", 1, "A", [9000]),
    ("fill", 1, "N", [None]),
    ("stop", 3, "A", list(range(1, 11))),
    ("stop", 2, "A", [99]),
    ("stop", 2, "B", [5]),
    ("late_stop", 3, "A", list(range(1, 10))),
    ("late_stop", 2, "A", [50, 60]),
    ("late_stop", 2, "B", list(range(1, 12))),
    ("late_stop", 1, "C", [7]),
    ("unpriced", 3, "A", [None]),
    ("unpriced", 2, "A", [5]),
]

# case -> dealer -> (count, min, avg, max, kept with the early stop)
EXPECTED = {
    "fill": {"A": (10, 100, 1260, 5000, True), "B": (2, 0, 500, 1000, True), "C": (1, 499, 499, 499, True)},
    "stop": {"A": (10, 1, 5.5, 10, True), "B": (1, 5, 5, 5, False)},
    "late_stop": {"A": (10, 1, 10.5, 60, True), "B": (10, 2, 6.5, 11, True), "C": (1, 7, 7, 7, False)},
    "unpriced": {"A": (1, 5, 5, 5, True)},
}


def case_listings(spark, case):
    rows = []
    for name, day, dealer, markups in SAMPLES:
        if name != case:
            continue
        path = f"{DAY[day]}/{DAY[day]}-10001.json"
        for i, m in enumerate(markups):
            rows.append(priced(path, f"{case}-{day}-{dealer}-{i:02d}", f"0{dealer}", dealer, m))
    return normalize_listings(landed_frame(spark, rows))


@pytest.mark.parametrize("case", sorted(EXPECTED))
@pytest.mark.parametrize("early_stop", [True, False])
def test_sample_cases(spark, case, early_stop):
    out = mk.dealer_markups(case_listings(spark, case), early_stop=early_stop, attributes=("dealerCd",))
    got = {
        r[mk.NAME]: (r["number_of_cars_with_markup"], float(r["minimum_markup"]), r["average_markup"],
                     float(r["maximum_markup"]))
        for r in out.collect()
    }
    want = {
        name: (n, lo, avg, hi)
        for name, (n, lo, avg, hi, kept) in EXPECTED[case].items()
        if kept or not early_stop
    }
    assert got == want


def test_first_non_null_attribute_in_rank_order(spark):
    rows = [
        (date(2023, 6, 3), "D", Decimal("300.00"), "V1", "01", None),
        (date(2023, 6, 3), "D", Decimal("200.00"), "V2", "01", "x"),
        (date(2023, 6, 2), "D", Decimal("900.00"), "V3", "01", "a"),
    ]
    df = spark.createDataFrame(
        rows, "snapshot_date date, dealerMarketingName string, markup decimal(13,2), vin string, "
              "dealerCd string, phoneNumber string")
    out = mk.dealer_markups(df, attributes=("phoneNumber",)).collect()
    assert [r["phoneNumber"] for r in out] == ["x"]


# ---------------------------------------------------------------- properties

def naive_profiles(rows, quota, early_stop, as_of=None):
    """The sample walked as a loop: newest snapshot first, each name topped up to the quota,
    stopping after the first snapshot at which every name seen so far is full."""
    usable = [r for r in rows if r[2] is not None and (as_of is None or r[0] <= as_of)]
    dates = sorted({r[0] for r in usable}, reverse=True)
    sample: dict = {}
    for d in dates:
        day = sorted((r for r in usable if r[0] == d),
                     key=lambda r: (-r[2], r[3] is None, r[3] or "", r[4]))
        for r in day:
            taken = sample.setdefault(r[1], [])
            if len(taken) < quota:
                taken.append(r[2])
        if early_stop and all(len(v) == quota for v in sample.values()):
            break
    return {n: (len(v), min(v), sum(v) / len(v), max(v)) for n, v in sample.items()}


row_strategy = st.tuples(
    st.integers(0, 4),
    st.sampled_from(["A", "B", "C"]),
    st.one_of(st.none(), st.integers(-3, 6).map(lambda x: x * 250)),
    st.one_of(st.none(), st.sampled_from(["V1", "V2", "V3", "V4"])),
    st.sampled_from(["01", "02"]),
)


def as_frame(spark, rows):
    base = date(2023, 6, 1)
    data = [(base + timedelta(days=2 * d), n, None if m is None else Decimal(m), v, c, f"r{i}")
            for i, (d, n, m, v, c) in enumerate(rows)]
    return spark.createDataFrame(
        data, "snapshot_date date, dealerMarketingName string, markup decimal(13,2), vin string, "
              "dealerCd string, options string"), data


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=25), st.sampled_from([2, 3]))
def test_sample_and_history_match_the_loop(spark, rows, quota):
    df, data = as_frame(spark, rows)
    plain = [(r[0], r[1], r[2], r[3], r[4]) for r in data]
    for early in (True, False):
        got = {r[mk.NAME]: (r["number_of_cars_with_markup"], float(r["minimum_markup"]),
                            round(r["average_markup"], 6), float(r["maximum_markup"]))
               for r in mk.dealer_markups(df, quota=quota, early_stop=early, attributes=()).collect()}
        want = {k: (a, float(b), round(float(c), 6), float(d))
                for k, (a, b, c, d) in naive_profiles(plain, quota, early).items()}
        assert got == want
    history = bf.markup_history(df, quota=quota).collect()
    got_h = {(r["snapshot_date"], r[mk.NAME]): (r["number_of_cars_with_markup"], float(r["minimum_markup"]),
                                                 round(r["average_markup"], 6), float(r["maximum_markup"]))
             for r in history}
    want_h = {}
    for d in sorted({r[0] for r in plain}):
        for k, (a, b, c, e) in naive_profiles(plain, quota, True, as_of=d).items():
            want_h[(d, k)] = (a, float(b), round(float(c), 6), float(e))
    assert got_h == want_h


def test_sample_is_a_partial_group_limit(spark):
    df, _ = as_frame(spark, [(0, "A", 250, "V1", "01")])
    plan = mk.recent_sample(mk.priced_named(df))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cutoff_walk_marks_at_most_one_date(spark):
    df, _ = as_frame(spark, [(d, n, 250, f"V{d}{n}{i}", "01") for d in range(3) for n in "AB" for i in range(3)])
    out = mk.sample_cutoff(df, quota=3).where(F.col("is_cutoff")).collect()
    assert [r["snapshot_date"] for r in out] == [date(2023, 6, 5)]
