"""Market queries on small landed tables with a result worked out by hand or by a plain loop."""

import random

from lotpulse.plans import market
from tests.frames import landed_frame, landed_row


def write_landed(spark, folder, rows):
    landed_frame(spark, rows).write.parquet(f"{folder}/listing_snapshots.parquet")
    return folder


def greedy(seen):
    """Regions in the order of the sightings they add: ``region -> (position, added)``."""
    order, covered = {}, set()
    while True:
        best = min(seen, key=lambda r: (-len(seen[r] - covered), r), default=None)
        if best is None or not seen[best] - covered:
            return order
        order[best] = (len(order) + 1, len(seen[best] - covered))
        covered |= seen[best]


def test_regions_follow_each_other_by_what_they_add(spark, workdir):
    rng = random.Random(3)
    rows, seen = [], {}
    for day in ("2026-01-05", "2026-01-07"):
        for region in ("10001", "10002", "20001", "30001", "40001"):
            for vin in rng.sample("ABCDEFGHIJ", rng.choice([2, 4, 6])):
                rows.append(landed_row(f"{day}/{day}-{region}.json", vin=vin))
                seen.setdefault(region, set()).add((day, vin))
    # A region that only repeats another, one without a vin, and a folder that is no date.
    seen["50001"] = {("2026-01-05", v) for d, v in seen["10001"] if d == "2026-01-05"}
    rows += [landed_row(f"{d}/{d}-50001 (1).json", vin=v) for d, v in seen["50001"]]
    rows += [landed_row("2026-01-05/2026-01-05-60001.json", vin=None), landed_row("scratch/x-70001.json", vin="Z")]
    seen["60001"] = set()
    got = {r.region: r for r in market.search_region_plan(spark, write_landed(spark, workdir, rows)).collect()}
    order, total = greedy(seen), len(set().union(*seen.values()))
    assert set(got) == set(seen)
    for region, sightings in seen.items():
        position, added = order.get(region, (None, 0))
        assert (got[region].position, got[region].sightings, got[region].new_sightings) == (position, len(sightings), added)
    assert max(r.covered_share or 0 for r in got.values()) == 1
    assert sum(r.new_sightings for r in got.values()) == total


def test_the_price_index_compares_only_cars_seen_twice(spark, workdir):
    def car(day, vin, price, series="S"):
        return landed_row(f"{day}/{day}-1.json", vin=vin, marketingSeries=series, price={"advertizedPrice": price})

    rows = [
        car("2026-01-05", "A", 100), car("2026-01-05", "B", 300), car("2026-01-05", "U", 0, "T"),
        car("2026-01-06", "A", 110), car("2026-01-06", "A", 120), car("2026-01-06", "C", 9000),
        car("2026-01-09", "A", 99), car("2026-01-09", "C", None),
    ]
    got = market.same_car_price_index(spark, write_landed(spark, workdir, rows)).collect()
    found = {(r.marketingSeries, str(r.snapshot_date)): (r.matched_cars, round(r.price_index, 9)) for r in got}
    assert found == {
        ("S", "2026-01-05"): (0, 100), ("S", "2026-01-06"): (1, 110), ("S", "2026-01-09"): (1, 99),
        ("T", "2026-01-05"): (0, 100), ("T", "2026-01-06"): (0, 100), ("T", "2026-01-09"): (0, 100),
    }
