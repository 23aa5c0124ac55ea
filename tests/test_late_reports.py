from datetime import datetime

import pytest

from breachlens.plans import late_reports, sql_text
from tests.oracle import assert_same, duckdb_result

SCHEMA = "event_date timestamp, ingested_at timestamp"


def _rows(counts):
    """Incidents made up for the test: {(event year, arrival year): number}."""
    return [(e and datetime(e, 6, 1), datetime(a, 7, 1)) for (e, a), n in counts.items() for _ in range(n)]


def _plain(counts):
    cells = {}
    for (e, a), n in counts.items():
        if e:
            cells[e, max(a - e, 0)] = cells.get((e, max(a - e, 0)), 0) + n
    last, most = max(max(e, a) for e, a in counts if e), max(d for _, d in cells)
    total = lambda k, upto: sum(n for (e, d), n in cells.items() if e <= last - k - 1 and d <= upto)
    out = {}
    for year in {e for e, _ in cells}:
        n = expected = sum(m for (e, _), m in cells.items() if e == year)
        for k in range(last - year, most):
            expected *= total(k, k + 1) / total(k, k) if total(k, k) else 1
        out[year] = (n, expected)
    return out


@pytest.mark.parametrize("counts", [
    {(2020, 2020): 80, (2020, 2021): 20, (2021, 2021): 90},
    {(2015, 2015): 9, (2015, 2018): 3, (2016, 2017): 4, (2017, 2017): 5, (2018, 2017): 2, (2018, 2018): 6, (None, 2019): 4},
    {(2020, 2020): 3}])
def test_matches_plain_triangle(spark, counts):
    got = late_reports.nowcast(spark.createDataFrame(_rows(counts), SCHEMA)).collect()
    assert {r.event_year: (r.reported, pytest.approx(r.expected)) for r in got} == _plain(counts)
    assert all(r.share_reported == pytest.approx(r.reported / r.expected) for r in got)


def test_example_and_empty_table(spark):
    df = spark.createDataFrame(_rows({(2020, 2020): 80, (2020, 2021): 20, (2021, 2021): 90}), SCHEMA)
    assert {r.event_year: r.expected for r in late_reports.nowcast(df).collect()} == {2020: 100, 2021: pytest.approx(112.5)}
    assert late_reports.nowcast(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(late_reports.late_report_nowcast(spark, base), duckdb_result(base, sql_text("late_report_nowcast")))
