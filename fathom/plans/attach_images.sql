-- Manifest rows matched by exact name to their smallest image id.
WITH img AS (
  SELECT image_id, regexp_replace(regexp_extract(image.origin, '([^/]*)$', 1), '\.jpg$', '') AS image_name,
         image.height = -1 OR image.data IS NULL OR octet_length(image.data) = 0 AS unreadable
  FROM fundus_images
)
SELECT m.row_no, m.csv_name, m.image_name, m.grade, min(i.image_id) AS image_id
FROM grade_manifest m JOIN img i ON i.image_name = m.image_name
GROUP BY m.row_no, m.csv_name, m.image_name, m.grade
