-- Submitter, table and zone names (zone defaults applied) with their safe identifiers.
WITH names AS (
  SELECT regexp_replace(submitter, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name FROM manifest_rows
  UNION SELECT table_name FROM table_contracts
  UNION SELECT coalesce(zones.staging, 'bronze_raw') FROM table_contracts
  UNION SELECT coalesce(zones.valid, 'bronze') FROM table_contracts
  UNION SELECT coalesce(zones.invalid, 'bronze_quarantine') FROM table_contracts
),
replaced AS (
  SELECT name, regexp_replace(name, '[^\p{L}\p{Nd}_]', '_', 'g') AS r FROM names
)
SELECT name,
       CASE WHEN name IS NULL OR name = '' THEN '_'
            WHEN regexp_matches(r, '^\p{Nd}') THEN '_' || r
            ELSE r END AS sanitized
FROM replaced
