-- Typed year text as an integer year (plain numbers truncated), and whether it is in 2004..2026.
SELECT incident_id, y AS year, coalesce(y BETWEEN 2004 AND 2026, false) AS in_range
FROM (SELECT incident_id, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents)
