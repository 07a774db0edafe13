-- Referable label: grade above 1.
SELECT row_no, image_name, grade, CAST(grade > 1 AS INTEGER) AS label FROM grade_manifest
