-- Per-epoch permutation of the training rows ordered by a seeded hash.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
e AS (SELECT unnest([0, 1, 2]) AS epoch)
SELECT CAST(e.epoch AS INTEGER) AS epoch,
       row_number() OVER (PARTITION BY e.epoch ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, s.row_no)), 1, 15)) AS BIGINT), s.row_no) - 1 AS position,
       s.row_no
FROM split s, e WHERE s.split = 'train'
