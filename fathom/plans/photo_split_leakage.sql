WITH train AS (
  SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS r, count(*) OVER () AS n
  FROM grade_manifest WHERE csv_name = 'train.csv'
), split AS (
  SELECT image_name, grade, CASE WHEN r >= n - round_even(0.142857 * n, 0) THEN 'val' ELSE 'train' END AS split FROM train
  UNION ALL
  SELECT image_name, grade, 'test' FROM grade_manifest WHERE csv_name <> 'train.csv'
), named AS (
  SELECT regexp_replace(regexp_extract(image.origin, '([^/]*)$', 1), '\.jpg$', '') AS image_name, min(image_id) AS image_id
  FROM fundus_images GROUP BY 1
), entries AS (
  SELECT i.image_id, i.image, s.split, s.grade
  FROM split s JOIN named USING (image_name) JOIN fundus_images i USING (image_id)
  WHERE i.image.height > 0 AND octet_length(i.image.data) > 0
)
SELECT min(image_id) AS image_id, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
       count(*) FILTER (split = 'test') AS n_test,
       coalesce(list_sort(list(DISTINCT grade::INT) FILTER (grade IS NOT NULL)), []) AS grades
FROM entries
GROUP BY image.height, image.width, image.nChannels, image.data
HAVING count(DISTINCT split) > 1
