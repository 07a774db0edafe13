-- First row of each group of equal (file, name, grade) rows.
SELECT csv_name, row_no, image_name, grade FROM (
  SELECT *, row_number() OVER (PARTITION BY csv_name, image_name, grade ORDER BY row_no) AS k
  FROM grade_manifest) WHERE k = 1
