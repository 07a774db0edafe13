-- Share predicted correctly.
WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, example_id ORDER BY pred_id) AS k
                 FROM predictions WHERE y_true IS NOT NULL) WHERE k = 1
),
scored AS (
  SELECT model_name, split, task, CASE WHEN task = 'binary' THEN 2 ELSE 5 END AS n_classes, example_id, y_true, scores, value,
         CASE WHEN task = 'ordinal' THEN CAST(least(greatest(round_even(value, 0), 0), 4) AS INTEGER)
              WHEN scores IS NOT NULL AND len(scores) = (CASE WHEN task = 'binary' THEN 2 ELSE 5 END)
                   AND NOT list_bool_or(list_transform(scores, lambda x: x IS NULL OR isnan(x)))
              THEN CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS y_pred
  FROM dedup
),
ok AS (SELECT * FROM scored WHERE y_pred IS NOT NULL)
SELECT model_name, split, count(*) AS n, count(*) FILTER (WHERE y_true = y_pred) AS n_correct,
       count(*) FILTER (WHERE y_true = y_pred) / count(*) AS accuracy
FROM ok GROUP BY model_name, split
