-- Step accuracy and balanced accuracy per run and slice.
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
),
users AS (SELECT exp_id, min(user_id) AS user_id FROM recordings GROUP BY exp_id),
sliced AS (
  SELECT run_name, y_true, CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END AS hit, s.slice, s.slice_value
  FROM flat LEFT JOIN users USING (exp_id), unnest([
    {'slice': 'all', 'slice_value': 'all'},
    {'slice': 'split', 'slice_value': CASE WHEN exp_id BETWEEN 1 AND 43 THEN 'train' WHEN exp_id BETWEEN 44 AND 55 THEN 'test' ELSE 'val' END},
    {'slice': 'recording', 'slice_value': CAST(exp_id AS VARCHAR)},
    {'slice': 'subject', 'slice_value': CAST(user_id AS VARCHAR)},
    {'slice': 'kind', 'slice_value': CASE WHEN y_true <= 5 THEN 'basic' ELSE 'transition' END}]) u(s)
  WHERE s.slice_value IS NOT NULL
),
classes AS (SELECT run_name, slice, slice_value, y_true, count(*) AS n, sum(hit) AS hits FROM sliced GROUP BY ALL)
SELECT run_name, slice, slice_value, CAST(sum(n) AS BIGINT) AS n_steps, sum(hits) / sum(n) AS accuracy, avg(hits / n) AS balanced_accuracy
FROM classes GROUP BY run_name, slice, slice_value
