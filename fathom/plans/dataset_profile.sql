-- Sizes and class counts per split of the binarised dataset.
WITH split AS (
  SELECT row_no, csv_name, image_name, grade,
         CASE WHEN csv_name <> 'train.csv' THEN 'test'
              WHEN row_number() OVER (PARTITION BY csv_name ORDER BY row_no DESC)
                   <= round_even(0.142857 * count(*) OVER (PARTITION BY csv_name), 0) THEN 'val'
              ELSE 'train' END AS split,
         CAST(grade > 1 AS INTEGER) AS label
  FROM grade_manifest
),
per_label AS (SELECT split, label, count(*) AS n FROM split GROUP BY split, label)
SELECT split,
       CAST(coalesce(sum(n) FILTER (WHERE label IS NOT NULL), 0) AS BIGINT) AS n_examples,
       CAST(coalesce(sum(n) FILTER (WHERE label IS NULL), 0) AS BIGINT) AS n_unlabelled,
       CAST(count(label) AS INTEGER) AS n_classes,
       map_from_entries(list(struct_pack(k := label, v := n)) FILTER (WHERE label IS NOT NULL)) AS class_counts,
       CASE WHEN split = 'train' THEN count(label) * max(n) FILTER (WHERE label IS NOT NULL) END AS balanced_examples
FROM per_label GROUP BY split
