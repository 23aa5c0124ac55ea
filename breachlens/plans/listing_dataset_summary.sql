-- Per publisher: usable listings, year range and distinct trimmed organisations.
WITH base AS (
  SELECT DISTINCT listing_id, source_id, organisation, year FROM breach_listings
), typed AS (
  SELECT listing_id, source_id, regexp_replace(organisation, '^\s+|\s+$', '', 'g') AS org,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt
  FROM base WHERE organisation IS NOT NULL AND NOT starts_with(organisation, 'visualisation')
), usable AS (
  SELECT *, TRY_CAST(trunc(TRY_CAST(yt AS DOUBLE)) AS INTEGER) AS y
  FROM typed WHERE regexp_full_match(yt, '\d+(\.\d+)?')
)
SELECT source_id, count(*) AS n, min(y) AS min_year, max(y) AS max_year,
       count(DISTINCT org) AS n_orgs
FROM usable WHERE y BETWEEN 2000 AND 2026 GROUP BY source_id
