-- Matched, missing, doubly stored, unreadable and unlisted names per label file.
WITH img AS (
  SELECT image_id, regexp_replace(regexp_extract(image.origin, '([^/]*)$', 1), '\.jpg$', '') AS image_name,
         image.height = -1 OR image.data IS NULL OR octet_length(image.data) = 0 AS unreadable
  FROM fundus_images
),
per_name AS (SELECT image_name, count(*) AS n_images, bool_and(unreadable) AS all_unreadable
             FROM img GROUP BY image_name),
listed AS (SELECT DISTINCT csv_name, image_name FROM grade_manifest)
SELECT l.csv_name, count(*) AS n_names,
       count(*) FILTER (WHERE p.n_images >= 1) AS n_matched,
       count(*) FILTER (WHERE p.n_images IS NULL) AS n_missing,
       count(*) FILTER (WHERE p.n_images >= 2) AS n_stored_twice,
       count(*) FILTER (WHERE p.all_unreadable) AS n_unreadable,
       CAST(NULL AS BIGINT) AS n_unlisted
FROM listed l LEFT JOIN per_name p ON p.image_name = l.image_name
GROUP BY l.csv_name
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL,
       count(*) FROM per_name WHERE image_name NOT IN (SELECT image_name FROM grade_manifest)
