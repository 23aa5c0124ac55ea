-- Per year: macro medians over the nineteen large economies, deltas and a min-max stress index.
WITH p AS (
  SELECT year, median(gdp_growth_pct) AS gdp_growth, median(unemployment_rate_pct) AS unemployment,
         median(inflation_cpi_pct) AS inflation_cpi, median(gdp_per_capita_usd) AS gdp_per_capita,
         median(public_debt_pct_gdp) AS public_debt, median(real_interest_rate_pct) AS interest_rate,
         median(current_account_pct_gdp) AS current_account
  FROM macro_indicators
  WHERE country_name IN ('United States', 'China', 'Japan', 'Germany', 'United Kingdom', 'France', 'Italy',
                         'Canada', 'South Korea', 'Australia', 'Brazil', 'India', 'Mexico', 'Russia', 'Turkey',
                         'Saudi Arabia', 'Indonesia', 'Argentina', 'South Africa')
  GROUP BY year
), d AS (
  SELECT *, coalesce(gdp_growth - lag(gdp_growth) OVER w, 0) AS gdp_growth_delta,
         coalesce(inflation_cpi - lag(inflation_cpi) OVER w, 0) AS inflation_delta,
         coalesce(unemployment - lag(unemployment) OVER w, 0) AS unemployment_delta,
         abs(inflation_cpi) AS ai, -gdp_growth AS ng
  FROM p WINDOW w AS (ORDER BY year)
), m AS (
  SELECT min(unemployment) AS u0, max(unemployment) AS u1, min(ai) AS a0, max(ai) AS a1,
         min(ng) AS g0, max(ng) AS g1 FROM d
)
SELECT year, gdp_growth, unemployment, inflation_cpi, gdp_per_capita, public_debt, interest_rate,
       current_account, gdp_growth_delta, inflation_delta, unemployment_delta,
       ((CASE WHEN u1 = u0 THEN unemployment * 0 ELSE (unemployment - u0) / (u1 - u0) END) +
        (CASE WHEN a1 = a0 THEN ai * 0 ELSE (ai - a0) / (a1 - a0) END) +
        (CASE WHEN g1 = g0 THEN ng * 0 ELSE (ng - g0) / (g1 - g0) END)) / 3 AS stress
FROM d, m
