-- Yearly outside series from the event database, carried one present year forward.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents
), p AS (
  SELECT y AS year, count(*) AS total,
         count(*) FILTER (WHERE coalesce(regexp_matches(lower(description), 'crypto|bitcoin|blockchain|ethereum|defi|nft|wallet|token|web3|dex|binance|coinbase'), false)) AS crypto_count,
         count(*) FILTER (WHERE actor_type = 'Nation-State') AS nation,
         count(*) FILTER (WHERE motive = 'Financial') AS fin,
         count(*) FILTER (WHERE event_type = 'Exploitive') AS expl,
         count(*) FILTER (WHERE coalesce(contains(lower(original_method), 'ransom'), false)) AS ransom
  FROM r WHERE y BETWEEN 2014 AND 2026 GROUP BY y
), v AS (
  SELECT year, total, crypto_count, crypto_count / total AS crypto_frac, nation / total AS nation_state_frac,
         fin / total AS financial_frac, expl / total AS exploitive_frac, ransom / total AS ransomware_frac,
         CASE WHEN lag(total) OVER (ORDER BY year) IS NULL THEN 0.0
              ELSE total / lag(total) OVER (ORDER BY year) - 1 END AS yoy_growth
  FROM p
)
SELECT year, lag(total) OVER w AS total_lag1, lag(crypto_count) OVER w AS crypto_count_lag1,
       lag(crypto_frac) OVER w AS crypto_frac_lag1, lag(nation_state_frac) OVER w AS nation_state_frac_lag1,
       lag(financial_frac) OVER w AS financial_frac_lag1, lag(exploitive_frac) OVER w AS exploitive_frac_lag1,
       lag(ransomware_frac) OVER w AS ransomware_frac_lag1, lag(yoy_growth) OVER w AS yoy_growth_lag1
FROM v WINDOW w AS (ORDER BY year)
