-- Distinct first subtype tokens with row counts.
SELECT subtype_token, count(*) AS n FROM (
  SELECT regexp_replace(split_part(event_subtype, ',', 1), '^\s+|\s+$', '', 'g') AS subtype_token
  FROM cyber_incidents)
WHERE subtype_token IS NOT NULL GROUP BY subtype_token
