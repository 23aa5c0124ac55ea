-- First listing per (trimmed organisation, year, method) by publisher order, then id.
WITH base AS (
  SELECT DISTINCT listing_id, source_id, organisation, year, method FROM breach_listings
), typed AS (
  SELECT listing_id, source_id, regexp_replace(organisation, '^\s+|\s+$', '', 'g') AS org,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt, method
  FROM base
  WHERE organisation IS NOT NULL AND NOT starts_with(organisation, 'visualisation')
), usable AS (
  SELECT *, TRY_CAST(trunc(TRY_CAST(yt AS DOUBLE)) AS INTEGER) AS y
  FROM typed WHERE regexp_full_match(yt, '\d+(\.\d+)?')
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY org, y, method
           ORDER BY CASE source_id WHEN 'IIB' THEN 0 WHEN 'DBN' THEN 1 WHEN 'DBEN' THEN 2
                                   WHEN 'DF1' THEN 3 ELSE 4 END, listing_id) AS rn
  FROM usable WHERE y BETWEEN 2000 AND 2026
)
SELECT listing_id, source_id, org AS organisation, y AS year, method FROM ranked WHERE rn = 1
