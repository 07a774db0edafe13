-- The first rounded 20% of training-file rows are validation.
SELECT row_no, image_name, grade,
       CASE WHEN csv_name <> 'train.csv' THEN 'test'
            WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no)
                 <= round_even(20 * count(*) OVER (PARTITION BY csv_name) / 100.0, 0) THEN 'val'
            ELSE 'train' END AS split
FROM grade_manifest
