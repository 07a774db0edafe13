-- Rows and percentage per grade within each file.
SELECT csv_name, grade, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY csv_name) AS pct
FROM grade_manifest WHERE grade IS NOT NULL GROUP BY csv_name, grade
