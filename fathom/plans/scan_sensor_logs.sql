-- Samples from raw sensor log lines; position is the rank among the file's non-blank lines.
WITH logs AS (
  SELECT regexp_extract(file_name, '(acc|gyro)_exp([0-9]+)_user([0-9]+)\.txt$', 1) AS sensor,
         CAST(regexp_extract(file_name, '(acc|gyro)_exp([0-9]+)_user([0-9]+)\.txt$', 2) AS BIGINT) AS exp_id,
         CAST(regexp_extract(file_name, '(acc|gyro)_exp([0-9]+)_user([0-9]+)\.txt$', 3) AS BIGINT) AS user_id,
         file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
  FROM raw_lines
  WHERE regexp_matches(file_name, '(acc|gyro)_exp([0-9]+)_user([0-9]+)\.txt$')
    AND NOT regexp_full_match(line, '\s*')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS pos FROM logs)
SELECT sensor, exp_id, user_id, pos,
       CAST(regexp_extract(s, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 1) AS DOUBLE) AS x,
       CAST(regexp_extract(s, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 2) AS DOUBLE) AS y,
       CAST(regexp_extract(s, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$', 3) AS DOUBLE) AS z
FROM ranked WHERE regexp_full_match(s, '([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)')
