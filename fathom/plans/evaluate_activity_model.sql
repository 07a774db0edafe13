-- Per-run step accuracy and balanced accuracy.
WITH valid AS (
  SELECT * FROM window_scores
  WHERE labels IS NOT NULL AND len(labels) = 25 AND list_bool_and(list_transform(labels, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 11))
    AND probs IS NOT NULL AND len(probs) = 25
    AND list_bool_and(list_transform(probs, lambda p: p IS NOT NULL AND len(p) = 12 AND list_bool_and(list_transform(p, lambda x: x IS NOT NULL))))
),
flat AS (
  SELECT window_id, CAST(t - 1 AS INTEGER) AS t, run_name, exp_id, win_start, win_start + t - 1 AS pos,
         labels[t] AS y_true, CAST(list_position(probs[t], list_max(probs[t])) - 1 AS INTEGER) AS y_pred, probs[t] AS p
  FROM valid, range(1, 26) r(t)
)
SELECT run_name, count(*) AS n_steps, avg(CASE WHEN y_true = y_pred THEN 1.0 ELSE 0.0 END) AS accuracy,
       (SELECT avg(r) FROM (SELECT avg(CASE WHEN f2.y_true = f2.y_pred THEN 1.0 ELSE 0.0 END) AS r
                            FROM flat f2 WHERE f2.run_name = f.run_name GROUP BY f2.y_true)) AS balanced_accuracy
FROM flat f GROUP BY run_name
