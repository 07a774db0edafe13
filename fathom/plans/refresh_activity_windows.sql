-- What each night's arrivals change: labelled readings, and the steps and windows of all that has arrived by then.
WITH reading AS (
  SELECT exp_id, sensor, pos, CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS run_date FROM sensor_readings GROUP BY ALL
), intervals AS (
  SELECT DISTINCT exp_id, act_id, seg_start, seg_end FROM activity_segments WHERE act_id BETWEEN 1 AND 12 AND seg_start <= seg_end
), labelled AS (
  SELECT r.exp_id, r.sensor, r.pos, r.run_date, count(*) AS n
  FROM reading r JOIN intervals i ON r.exp_id = i.exp_id AND r.pos >= i.seg_start AND r.pos < i.seg_end GROUP BY ALL
), nights AS (
  SELECT run_date, exp_id, count(*) AS n_new FROM labelled GROUP BY ALL
), places AS (
  SELECT exp_id, pos, min(run_date) AS run_date, any_value(n) AS n FROM labelled GROUP BY exp_id, pos
), counted AS (
  SELECT g.run_date, g.exp_id, g.n_new, CAST(sum(p.n) AS BIGINT) AS n_steps
  FROM nights g JOIN places p ON p.exp_id = g.exp_id AND p.run_date <= g.run_date GROUP BY ALL
)
SELECT run_date, exp_id, n_new, n_steps, CASE WHEN n_steps >= 250 THEN (n_steps - 250) // 125 + 1 ELSE 0 END AS n_windows FROM counted
