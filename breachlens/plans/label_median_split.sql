-- Country-years whose crypto share is above the country's median share.
WITH u AS (
  SELECT country, y AS year, incident_id, coalesce(regexp_matches(lower(description), 'crypto|bitcoin|blockchain|ethereum|defi|nft|wallet|token|web3|dex|binance|coinbase'), false) AS crypto
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents)
  WHERE y BETWEEN 2004 AND 2026 AND country IS NOT NULL
), s AS (
  SELECT country, year, count(DISTINCT incident_id) AS n,
         count(DISTINCT incident_id) FILTER (WHERE crypto) AS crypto_count
  FROM u GROUP BY country, year
), f AS (SELECT *, crypto_count / n AS frac FROM s)
SELECT country, year, n, crypto_count, frac,
       CASE WHEN frac > median(frac) OVER (PARTITION BY country) THEN 1 ELSE 0 END AS label
FROM f
