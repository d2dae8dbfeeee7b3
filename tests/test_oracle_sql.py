"""Jobs whose result plain SQL can state, against that SQL run by DuckDB on the same tables."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from audiencekpi.plans import oracle, shipped

TABLES = ["page_views", "transactions", "email_activity", "profiles", "kpi_history", "catalog_documents"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
def test_job_equals_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.sql(oracle.sql_for(name))
    df = getattr(shipped, name)(spark, folder)
    assert df.columns == expected.columns
    got = [tuple(r) for r in df.collect()]
    assert _bag(got) == _bag(expected.fetchall())
