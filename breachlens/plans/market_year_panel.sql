-- Per year from 2004: market summaries with year-on-year changes of the means.
WITH d AS (
  SELECT DISTINCT * FROM market_days
), t AS (
  SELECT *, CASE WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(trade_date, '%Y-%m-%d')
                 WHEN regexp_full_match(trade_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(trade_date, '%m/%d/%Y')
            END AS dt
  FROM d
), p AS (
  SELECT CAST(year(dt) AS INTEGER) AS year, avg(vix_close) AS vix_mean, max(vix_close) AS vix_max,
         stddev_samp(vix_close) AS vix_std, avg(geopolitical_risk_score) AS geo_risk_mean,
         max(geopolitical_risk_score) AS geo_risk_max, avg(sentiment_score) AS sentiment_mean,
         stddev_samp(sentiment_score) AS sentiment_std, avg(daily_return_pct) AS market_return_mean,
         avg(volatility_range) AS market_volatility,
         CAST(sum(federal_rate_change_flag) AS BIGINT) AS fed_rate_changes,
         CAST(sum(economic_news_flag) AS BIGINT) AS economic_news_days
  FROM t WHERE year(dt) >= 2004 GROUP BY year(dt)
)
SELECT *, coalesce(vix_mean - lag(vix_mean) OVER w, 0) AS vix_yoy_change,
       coalesce(geo_risk_mean - lag(geo_risk_mean) OVER w, 0) AS geo_risk_yoy_change,
       coalesce(sentiment_mean - lag(sentiment_mean) OVER w, 0) AS sentiment_yoy_change
FROM p WINDOW w AS (ORDER BY year)
