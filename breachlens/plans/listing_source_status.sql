-- Per publisher: rows read, distinct listings, banner and bad-year rejects, kept listings.
WITH typed AS (
  SELECT listing_id, source_id,
         organisation IS NULL OR starts_with(organisation, 'visualisation') AS banner,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt
  FROM breach_listings
), flagged AS (
  SELECT *, CASE WHEN regexp_full_match(yt, '\d+(\.\d+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(yt AS DOUBLE)) AS INTEGER) END AS y
  FROM typed
), per_listing AS (
  SELECT source_id, listing_id, count(*) AS copies, bool_or(banner) AS banner,
         bool_or(NOT banner AND (y IS NULL OR y NOT BETWEEN 2000 AND 2026)) AS bad_year
  FROM flagged GROUP BY source_id, listing_id
)
SELECT source_id, sum(copies)::BIGINT AS rows_read, count(*) AS listings,
       count(*) FILTER (WHERE banner) AS banner_rows,
       count(*) FILTER (WHERE bad_year) AS bad_year_rows,
       count(*) - count(*) FILTER (WHERE banner) - count(*) FILTER (WHERE bad_year) AS kept_rows
FROM per_listing GROUP BY source_id
