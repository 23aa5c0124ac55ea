-- Records lost per listing from its messy text.
WITH b AS (
  SELECT DISTINCT listing_id, records_lost FROM breach_listings
), s1 AS (
  SELECT listing_id, records_lost,
         regexp_replace(regexp_replace(regexp_replace(lower(records_lost), '^\s+|\s+$', '', 'g'),
                        '\[.*?\]', '', 'g'), '^\s+|\s+$', '', 'g') AS s
  FROM b
), s2 AS (
  SELECT listing_id, records_lost,
         replace(CASE WHEN regexp_full_match(s, '\d{1,3}(\.\d{3})+') THEN replace(s, '.', '')
                      WHEN regexp_full_match(s, '\d+,\d{1,2}(e[+-]\d+)?') THEN replace(s, ',', '.')
                      ELSE replace(s, ',', '') END, ' ', '') AS s
  FROM s1
), s3 AS (
  SELECT listing_id, records_lost, s,
         regexp_extract(s, '^([\d.]+)', 1) AS lead,
         regexp_extract(s, '^[\d.]+([kmb]?)', 1) AS unit
  FROM s2
)
SELECT listing_id,
       CASE WHEN records_lost IS NULL THEN NULL
            WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s AS DOUBLE)
            WHEN regexp_full_match(lead, '(\d+\.?\d*|\.\d+)') THEN CAST(lead AS DOUBLE) *
                 CASE unit WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1 END
       END AS records
FROM s3
