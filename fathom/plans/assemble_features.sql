-- Labelled samples as one feature list and a zero-based label.
WITH aligned AS (
  SELECT coalesce(a.exp_id, g.exp_id) AS exp_id, coalesce(a.user_id, g.user_id) AS user_id,
         coalesce(a.pos, g.pos) AS pos,
         a.x AS acc_x, a.y AS acc_y, a.z AS acc_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
  FROM (SELECT DISTINCT exp_id, user_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'acc') a
  FULL OUTER JOIN (SELECT DISTINCT exp_id, user_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'gyro') g
    ON a.exp_id = g.exp_id AND a.pos = g.pos
), intervals AS (
  SELECT min(seg_no) AS seg_no, exp_id, act_id, seg_start, seg_end
  FROM activity_segments
  WHERE act_id BETWEEN 1 AND 12 AND seg_start <= seg_end
  GROUP BY exp_id, act_id, seg_start, seg_end
), labelled AS (
  SELECT a.exp_id, i.seg_no, a.pos, CAST(i.act_id - 1 AS INTEGER) AS label,
         a.acc_x, a.acc_y, a.acc_z, a.gyro_x, a.gyro_y, a.gyro_z
  FROM aligned a JOIN intervals i
    ON a.exp_id = i.exp_id AND a.pos >= i.seg_start AND a.pos < i.seg_end
)
SELECT exp_id, seg_no, pos, [acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z] AS features, label
FROM labelled
