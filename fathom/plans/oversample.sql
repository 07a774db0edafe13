-- Every class drawn with replacement up to the largest class's size by hashed ranks.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
rows AS (SELECT label, row_no, image_name,
                row_number() OVER (PARTITION BY label ORDER BY row_no) - 1 AS rk,
                count(*) OVER (PARTITION BY label) AS n_c
         FROM split WHERE split = 'train' AND label IS NOT NULL),
sizes AS (SELECT DISTINCT label, n_c FROM rows),
draws AS (SELECT s.label, d.draw_no, s.n_c
          FROM sizes s, (SELECT unnest(range(0, (SELECT max(n_c) FROM sizes))) AS draw_no) d)
SELECT d.label, d.draw_no, r.row_no, r.image_name
FROM draws d JOIN rows r ON r.label = d.label
 AND r.rk = CAST(('0x' || substr(md5(concat_ws(':', 2023, d.label, d.draw_no)), 1, 15)) AS BIGINT) % d.n_c
