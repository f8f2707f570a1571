"""Helpers shared by the tests: result normalisation and the SQL reference engine."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

LANDED_TABLES = (
    "listing_snapshots",
    "inventory_pages",
    "dealer_documents",
    "dealer_directory",
    "search_regions",
    "finished_days",
    "response_pages",
    "archived_listings",
    "archived_dealers",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime, date, str)):
        return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in con.sql(sql).fetchall())


def duck(root: str):
    """An in-memory SQL engine with one view per landed table of ``root``."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(df, con, sql: str, columns: bool = True):
    """The Spark result equals the SQL result as a multiset of rows (and column names)."""
    rel = con.sql(sql)
    if columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = spark_rows(df), sql_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
