-- Names for every class id seen as true or predicted.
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
ids AS (SELECT y_true AS class_id FROM flat UNION SELECT y_pred FROM flat)
SELECT CAST(i.class_id AS INTEGER) AS class_id, coalesce(n.act_name, 'Class ' || i.class_id) AS class_name
FROM ids i LEFT JOIN activity_names n ON n.act_id = i.class_id + 1
WHERE i.class_id IS NOT NULL
