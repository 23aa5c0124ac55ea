-- Usable listings per year and publisher, zero-filled.
WITH base AS (
  SELECT DISTINCT listing_id, source_id, organisation, year FROM breach_listings
), typed AS (
  SELECT listing_id, source_id, regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt
  FROM base WHERE organisation IS NOT NULL AND NOT starts_with(organisation, 'visualisation')
), usable AS (
  SELECT *, TRY_CAST(trunc(TRY_CAST(yt AS DOUBLE)) AS INTEGER) AS y
  FROM typed WHERE regexp_full_match(yt, '\d+(\.\d+)?')
)
SELECT y AS year,
       count(*) FILTER (WHERE source_id = 'IIB') AS n_iib,
       count(*) FILTER (WHERE source_id = 'DBN') AS n_dbn,
       count(*) FILTER (WHERE source_id = 'DBEN') AS n_dben,
       count(*) FILTER (WHERE source_id = 'DF1') AS n_df1
FROM usable WHERE y BETWEEN 2000 AND 2026 GROUP BY y
