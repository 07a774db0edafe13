-- Windows numbered per split in (experiment, window) order.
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
), steps AS (
  SELECT exp_id, row_number() OVER (PARTITION BY exp_id ORDER BY seg_no, pos) - 1 AS step,
         seg_no, pos, label, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z
  FROM labelled
), zs AS (
  SELECT exp_id, step, label, CASE WHEN stddev_samp(acc_x) OVER e > 0 THEN (acc_x - avg(acc_x) OVER e) / stddev_samp(acc_x) OVER e END AS acc_x, CASE WHEN stddev_samp(acc_y) OVER e > 0 THEN (acc_y - avg(acc_y) OVER e) / stddev_samp(acc_y) OVER e END AS acc_y, CASE WHEN stddev_samp(acc_z) OVER e > 0 THEN (acc_z - avg(acc_z) OVER e) / stddev_samp(acc_z) OVER e END AS acc_z, CASE WHEN stddev_samp(gyro_x) OVER e > 0 THEN (gyro_x - avg(gyro_x) OVER e) / stddev_samp(gyro_x) OVER e END AS gyro_x, CASE WHEN stddev_samp(gyro_y) OVER e > 0 THEN (gyro_y - avg(gyro_y) OVER e) / stddev_samp(gyro_y) OVER e END AS gyro_y, CASE WHEN stddev_samp(gyro_z) OVER e > 0 THEN (gyro_z - avg(gyro_z) OVER e) / stddev_samp(gyro_z) OVER e END AS gyro_z
  FROM steps WINDOW e AS (PARTITION BY exp_id)
), slid AS (
  SELECT z.exp_id, w.win_no,
         list([z.acc_x, z.acc_y, z.acc_z, z.gyro_x, z.gyro_y, z.gyro_z] ORDER BY z.step) AS features,
         list(z.label ORDER BY z.step) AS labels
  FROM (SELECT exp_id, unnest(range(0, (count(*) - 250) // 125 + 1)) AS win_no
        FROM zs GROUP BY exp_id HAVING count(*) >= 250) w
  JOIN zs z ON z.exp_id = w.exp_id AND z.step BETWEEN w.win_no * 125 AND w.win_no * 125 + 249
  GROUP BY z.exp_id, w.win_no
),
sp AS (SELECT exp_id, win_no, CASE WHEN exp_id BETWEEN 1 AND 43 THEN 'train' WHEN exp_id BETWEEN 44 AND 55 THEN 'test' ELSE 'val' END AS split FROM slid)
SELECT split, dense_rank() OVER (PARTITION BY split ORDER BY exp_id) - 1 AS source_no,
       row_number() OVER (PARTITION BY split ORDER BY exp_id, win_no) - 1 AS seq_no,
       exp_id, win_no
FROM sp
