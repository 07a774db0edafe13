-- Names a file lists with two or more distinct grades.
SELECT csv_name, image_name, count(*) AS n_rows,
       list_sort(list_distinct(list(grade) FILTER (WHERE grade IS NOT NULL))) AS grades,
       min(row_no) AS first_row_no
FROM grade_manifest GROUP BY csv_name, image_name
HAVING count(DISTINCT grade) >= 2
