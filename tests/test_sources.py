import pytest

from breachlens.plans import briefs, exploits, notices, sql_text
from tests.oracle import assert_same, duckdb_result

JOBS = {
    "health_breach_method": notices.health_breach_method,
    "breach_date_year": notices.breach_date_year,
    "notice_method_text": notices.notice_method_text,
    "notice_industry_shares": notices.notice_industry_shares,
    "notice_external_fractions": notices.notice_external_fractions,
    "brief_paragraphs": briefs.brief_paragraphs,
    "brief_loss_usd": briefs.brief_loss_usd,
    "exploit_year_core": exploits.exploit_year_core,
    "loss_histogram": exploits.loss_histogram,
    "loss_gap_fill": exploits.loss_gap_fill,
    "loss_winsorize": exploits.loss_winsorize,
    "attack_type_pareto": exploits.attack_type_pareto,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, base), duckdb_result(base, sql_text(name)), rel=1e-9, abs_=1e-6)


def test_approx_loss_quantiles_within_one_percent_of_rank(spark, sf001):
    got = exploits.approx_loss_quantiles(spark, sf001).toPandas()
    raw = duckdb_result(sf001, "SELECT chain, loss_usd_approx AS v FROM defi_exploits WHERE loss_usd_approx IS NOT NULL")
    for row in got.itertuples():
        vals = sorted(raw[raw.chain == row.chain].v)
        n = len(vals)
        assert n == row.n
        for q, v in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.98, row.q98)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_paragraph_classes_rules(spark):
    from pyspark.sql import functions as F
    rows = [("Bank exchange hospital record",), ("A phishing then hack",), ("nothing here",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(briefs.paragraph_sector(F.col("t")).alias("s"),
                    briefs.paragraph_method(F.col("t")).alias("m")).collect()
    assert [(r.s, r.m) for r in got] == [("financial", "unknown"), ("government", "phishing"),
                                         ("government", "unknown")]
