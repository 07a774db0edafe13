-- Class id and name from raw dictionary lines.
WITH f AS (
  SELECT regexp_extract(file_name, '^(.*)/activity_labels\.txt$', 1) AS folder,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
  FROM raw_lines WHERE suffix(file_name, 'activity_labels.txt') AND NOT regexp_full_match(line, '\s*')
)
SELECT folder, CAST(regexp_extract(s, '^([+-]?[0-9]+)\s+(.*)$', 1) AS INTEGER) AS act_id,
       regexp_replace(regexp_extract(s, '^([+-]?[0-9]+)\s+(.*)$', 2), '^\s+|\s+$', '', 'g') AS act_name
FROM f WHERE regexp_matches(s, '^([+-]?[0-9]+)\s+(.*)$')
