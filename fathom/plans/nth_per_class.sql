-- The 3rd test example of class 0 and the 22nd of class 1.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
r AS (SELECT label, row_no, image_name, row_number() OVER (PARTITION BY label ORDER BY row_no) AS k
      FROM split WHERE split = 'test' AND label IS NOT NULL)
SELECT label, CAST(k AS INTEGER) AS nth, row_no, image_name FROM r
WHERE (label = 0 AND k = 3) OR (label = 1 AND k = 22)
