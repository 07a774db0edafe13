-- Batches of 32 training rows in file order.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
r AS (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS rk FROM split WHERE split = 'train')
SELECT row_no, rk // 32 AS batch_no, CAST(rk % 32 AS INTEGER) AS batch_pos FROM r
