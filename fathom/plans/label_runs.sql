-- Maximal runs of one label over consecutive positions (gaps and islands).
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
),
covering AS (
  SELECT a.exp_id, a.pos, max(i.seg_no) AS seg_no
  FROM aligned a JOIN intervals i ON a.exp_id = i.exp_id AND a.pos BETWEEN i.seg_start AND i.seg_end
  GROUP BY a.exp_id, a.pos
),
timeline AS (
  SELECT a.exp_id, a.pos, CAST(coalesce(i.act_id - 1, -1) AS INTEGER) AS label
  FROM aligned a LEFT JOIN covering c ON a.exp_id = c.exp_id AND a.pos = c.pos
  LEFT JOIN intervals i ON i.seg_no = c.seg_no
),
islands AS (
  SELECT exp_id, label, pos,
         pos - row_number() OVER (PARTITION BY exp_id, label ORDER BY pos) AS grp
  FROM timeline WHERE label <> -1
)
SELECT exp_id, label, min(pos) AS run_start, max(pos) + 1 AS run_end
FROM islands GROUP BY exp_id, label, grp
