-- Shuffled batches of 32 repeated over epochs up to step 25000.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
t AS (SELECT row_no FROM split WHERE split = 'train'),
p AS (SELECT (count(*) + 31) // 32 AS per_epoch FROM t),
e AS (SELECT unnest(range(0, (25000 + (SELECT per_epoch FROM p) - 1) // (SELECT per_epoch FROM p))) AS epoch),
pos AS (SELECT e.epoch, t.row_no,
               row_number() OVER (PARTITION BY e.epoch ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, t.row_no)), 1, 15)) AS BIGINT), t.row_no) - 1 AS position
        FROM t, e)
SELECT epoch * (SELECT per_epoch FROM p) + position // 32 + 1 AS step, epoch, row_no
FROM pos WHERE epoch * (SELECT per_epoch FROM p) + position // 32 + 1 <= 25000
