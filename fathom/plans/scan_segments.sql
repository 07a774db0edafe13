-- Intervals from raw labels-file lines; seg_no is the rank among non-blank lines.
WITH f AS (
  SELECT regexp_extract(file_name, '^(.*)/RawData/labels\.txt$', 1) AS folder, file_name, line_no,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
  FROM raw_lines
  WHERE regexp_matches(file_name, '^(.*)/RawData/labels\.txt$') AND NOT regexp_full_match(line, '\s*')
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS seg_no,
                  string_split_regex(s, '\s+') AS p FROM f)
SELECT folder, seg_no, CAST(p[1] AS BIGINT) AS exp_id, CAST(p[2] AS BIGINT) AS user_id,
       CAST(p[3] AS INTEGER) AS act_id, CAST(p[4] AS BIGINT) AS seg_start, CAST(p[5] AS BIGINT) AS seg_end
FROM ranked WHERE regexp_full_match(s, '[+-]?[0-9]+(\s+[+-]?[0-9]+){4}')
