"""Every query that has reference SQL agrees with it in DuckDB, rows and order."""

import glob
import os

import pytest
from compare import duck, first_difference, rows_of_duck, rows_of_spark, same_multiset, same_sequence

from sparestock.plans import jobs, streams

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "..", "operators")
# Reference SQL named for what it computes, checked against the stream that computes it.
RUNNERS = {
    "critical_crossings": streams.stream_critical_crossings,
    "accepted_sales_by_day": streams.stream_daily_revenue,
    "hourly_request_outcomes": streams.stream_request_monitor,
}
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def _ordered(sql: str) -> bool:
    return sql.strip().splitlines()[-1].lstrip().startswith("ORDER BY")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, name):
    location = request.getfixturevalue(data)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    df = RUNNERS.get(name, getattr(jobs, name, None))(spark, location)
    got = rows_of_spark(df)
    cols, want = rows_of_duck(duck(location), sql)
    assert cols == df.columns
    assert same_multiset(got, want), first_difference(got, want)
    if _ordered(sql):
        assert same_sequence(got, want)
