-- Per-experiment sample counts, repeats, null axes and gyroscope gaps.
WITH per_sensor AS (
  SELECT exp_id, sensor, count(DISTINCT pos) AS samples, count(*) - count(DISTINCT pos) AS repeats,
         count(DISTINCT CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN pos END) AS null_samples,
         max(pos) AS max_pos, max(user_id) AS user_id
  FROM sensor_readings GROUP BY exp_id, sensor
)
SELECT exp_id, max(user_id) AS user_id,
       coalesce(sum(samples) FILTER (WHERE sensor = 'acc'), 0) AS acc_samples,
       coalesce(sum(samples) FILTER (WHERE sensor = 'gyro'), 0) AS gyro_samples,
       sum(repeats) AS repeated_rows, sum(null_samples) AS null_axis_samples,
       max(max_pos) FILTER (WHERE sensor = 'acc') AS acc_max_pos,
       max(max_pos) FILTER (WHERE sensor = 'gyro') AS gyro_max_pos,
       coalesce(sum(samples) FILTER (WHERE sensor = 'gyro'), 0) = 0 AS gyro_missing,
       coalesce(sum(samples) FILTER (WHERE sensor = 'acc'), 0) - coalesce(sum(samples) FILTER (WHERE sensor = 'gyro'), 0) AS length_gap
FROM per_sensor GROUP BY exp_id
