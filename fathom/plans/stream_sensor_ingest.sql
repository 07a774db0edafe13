-- One row per (experiment, sensor, position) with its earliest arrival.
SELECT exp_id, arg_min(user_id, received_at) AS user_id, sensor, pos,
       arg_min(x, received_at) AS x, arg_min(y, received_at) AS y, arg_min(z, received_at) AS z,
       min(received_at) AS received_at
FROM sensor_readings GROUP BY exp_id, sensor, pos
