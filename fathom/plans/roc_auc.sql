-- Exact pairwise AUC by the class-1 logit, ties counting one half.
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
ok AS (SELECT * FROM scored WHERE y_pred IS NOT NULL),
b AS (SELECT model_name, split, y_true, scores[2] AS score FROM ok WHERE task = 'binary'),
pairs AS (
  SELECT p.model_name, p.split,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM b p JOIN b n ON p.model_name = n.model_name AND p.split = n.split AND p.y_true = 1 AND n.y_true = 0
  GROUP BY p.model_name, p.split
),
sizes AS (SELECT model_name, split, count(*) FILTER (WHERE y_true = 1) AS n_pos,
                 count(*) FILTER (WHERE y_true = 0) AS n_neg FROM b GROUP BY model_name, split)
SELECT s.model_name, s.split, s.n_pos, s.n_neg,
       CASE WHEN s.n_pos > 0 AND s.n_neg > 0 THEN coalesce(p.wins, 0) / (s.n_pos * s.n_neg) ELSE 0.0 END AS auc
FROM sizes s LEFT JOIN pairs p USING (model_name, split)
