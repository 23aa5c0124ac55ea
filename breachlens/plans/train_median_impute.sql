-- Macro indicators in long form, NULLs filled with the median over years before 2020 (else 0).
WITH l AS (
  SELECT country_name, year, 'gdp_growth_pct' AS indicator, CAST(gdp_growth_pct AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'unemployment_rate_pct' AS indicator, CAST(unemployment_rate_pct AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'inflation_cpi_pct' AS indicator, CAST(inflation_cpi_pct AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'gdp_per_capita_usd' AS indicator, CAST(gdp_per_capita_usd AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'public_debt_pct_gdp' AS indicator, CAST(public_debt_pct_gdp AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'real_interest_rate_pct' AS indicator, CAST(real_interest_rate_pct AS DOUBLE) AS value FROM macro_indicators
  UNION ALL SELECT country_name, year, 'current_account_pct_gdp' AS indicator, CAST(current_account_pct_gdp AS DOUBLE) AS value FROM macro_indicators
), m AS (
  SELECT indicator, coalesce(median(value) FILTER (WHERE year < 2020), 0) AS m FROM l GROUP BY indicator
)
SELECT country_name, year, l.indicator, coalesce(value, m) AS value, value IS NULL AS imputed
FROM l JOIN m USING (indicator)
