-- Recall of every class of the class list.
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
ok AS (SELECT * FROM scored WHERE y_pred IS NOT NULL), cm AS (
  SELECT g.model_name, g.split, t.c AS y_true, p.c AS y_pred, count(o.example_id) AS n
  FROM (SELECT DISTINCT model_name, split, n_classes FROM ok) g
  CROSS JOIN LATERAL (SELECT unnest(range(0, g.n_classes)) AS c) t
  CROSS JOIN LATERAL (SELECT unnest(range(0, g.n_classes)) AS c) p
  LEFT JOIN ok o ON o.model_name = g.model_name AND o.split = g.split AND o.y_true = t.c AND o.y_pred = p.c
  GROUP BY g.model_name, g.split, t.c, p.c
), pc AS (
  SELECT model_name, split, y_true AS class_id,
         sum(n) FILTER (WHERE y_true = y_pred) AS tp,
         sum(n) AS support
  FROM cm GROUP BY model_name, split, y_true
),
pp AS (SELECT model_name, split, y_pred AS class_id, sum(n) AS predicted FROM cm GROUP BY model_name, split, y_pred)
SELECT model_name, split, CAST(class_id AS INTEGER) AS class_id, CAST(support AS BIGINT) AS support,
       CAST(coalesce(tp, 0) AS BIGINT) AS tp,
       CASE WHEN support > 0 THEN coalesce(tp, 0) / support ELSE 0.0 END AS recall
FROM pc
