-- First listed event subtype, white space trimmed, case kept.
SELECT incident_id, regexp_replace(split_part(event_subtype, ',', 1), '^\s+|\s+$', '', 'g') AS subtype_token
FROM cyber_incidents
