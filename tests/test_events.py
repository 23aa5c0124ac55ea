import pytest

from breachlens.plans import events
from tests.oracle import assert_same, duckdb_result

JOBS = {
    "parse_year_tolerant": events.parse_year_tolerant,
    "parse_magnitude": events.parse_magnitude,
    "subtype_first_token": events.subtype_first_token,
    "subtype_domain": events.subtype_domain,
    "incident_crypto_mention": events.incident_crypto_mention,
    "incident_method_override": events.incident_method_override,
    "top_industry_counts": events.top_industry_counts,
    "null_profile": events.null_profile,
    "incident_lag_features": events.incident_lag_features,
    "rolling_mean_prior": events.rolling_mean_prior,
    "rolling_std_prior": events.rolling_std_prior,
    "delta_rising": events.delta_rising,
    "cumulative_sum": events.cumulative_sum,
    "trend_slope_prior": events.trend_slope_prior,
    "period_growth": events.period_growth,
    "label_median_split": events.label_median_split,
    "label_top_quartile": events.label_top_quartile,
    "walk_forward_folds": events.walk_forward_folds,
    "incident_event_fractions": events.incident_event_fractions,
}


def test_approx_distinct_organizations_close_to_exact(spark, sf001):
    got = events.approx_distinct_organizations(spark, sf001).toPandas()
    exact = duckdb_result(sf001, """
        SELECT country, y AS year, count(*) AS n_rows, count(DISTINCT organization) AS n_exact
        FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS INTEGER) AS y
              FROM cyber_incidents
              WHERE regexp_full_match(regexp_replace(year, '^\\s+|\\s+$', '', 'g'), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
        WHERE y BETWEEN 2004 AND 2026 AND country IS NOT NULL GROUP BY ALL""")
    m = got.merge(exact, on=["country", "year"])
    assert len(m) == len(exact) == len(got)
    assert (m.n_rows_x == m.n_rows_y).all()
    err = (m.n_orgs_approx - m.n_exact).abs() / m.n_exact.clip(lower=1)
    assert (err <= 0.10).all()
