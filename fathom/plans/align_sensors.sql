-- Six-channel samples: distinct accelerometer and gyroscope rows paired by a full outer join.
WITH aligned AS (
  SELECT coalesce(a.exp_id, g.exp_id) AS exp_id, coalesce(a.user_id, g.user_id) AS user_id,
         coalesce(a.pos, g.pos) AS pos,
         a.x AS acc_x, a.y AS acc_y, a.z AS acc_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
  FROM (SELECT DISTINCT exp_id, user_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'acc') a
  FULL OUTER JOIN (SELECT DISTINCT exp_id, user_id, pos, x, y, z FROM sensor_readings WHERE sensor = 'gyro') g
    ON a.exp_id = g.exp_id AND a.pos = g.pos
)
SELECT * FROM aligned
