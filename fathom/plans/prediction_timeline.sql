-- Per scored position, the earliest window's classes beside the aligned channels.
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
first AS (
  SELECT * FROM (SELECT run_name, exp_id, pos, y_true, y_pred,
                        row_number() OVER (PARTITION BY run_name, exp_id, pos ORDER BY win_start, window_id) AS k
                 FROM flat) WHERE k = 1
),
acc AS (SELECT DISTINCT exp_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'acc'),
gyro AS (SELECT DISTINCT exp_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'gyro')
SELECT f.run_name, f.exp_id, f.pos, f.y_true, f.y_pred, a.x AS acc_x, a.y AS acc_y, a.z AS acc_z,
       g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
FROM first f LEFT JOIN acc a ON a.exp_id = f.exp_id AND a.pos = f.pos
LEFT JOIN gyro g ON g.exp_id = f.exp_id AND g.pos = f.pos
