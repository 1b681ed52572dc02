-- Manifest lines as ordered entries, fields trimmed of Unicode white space.
SELECT manifest, line_no,
       CAST(row_number() OVER (PARTITION BY manifest ORDER BY line_no) AS INTEGER) AS entry_no,
       regexp_replace(submitter, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS submitter,
       regexp_replace(source_folder, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS source_folder,
       regexp_replace(file_pattern, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS file_pattern,
       regexp_replace(contract, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS contract
FROM (SELECT DISTINCT * FROM manifest_rows)
