-- Progress per run from its resolved log.
WITH c AS (
  SELECT run_id, step, arg_max(loss, logged_at) AS loss, arg_max(n_examples, logged_at) AS n_examples,
         arg_max(n_correct, logged_at) AS n_correct, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(val_acc, logged_at) AS val_acc, max(logged_at) AS logged_at,
         CAST(count(DISTINCT logged_at) AS INTEGER) AS attempts
  FROM (SELECT DISTINCT * FROM train_steps) GROUP BY run_id, step
)
SELECT r.run_id, r.sweep_name, r.status, r.total_steps, max(c.step) AS last_step,
       count(c.step) AS n_steps, count(*) FILTER (WHERE c.attempts > 1) AS n_relogged,
       count(*) FILTER (WHERE isnan(c.loss)) AS n_nan_loss,
       coalesce(max(c.step) = r.total_steps, false) AS reached_total
FROM train_runs r LEFT JOIN c ON c.run_id = r.run_id
GROUP BY r.run_id, r.sweep_name, r.status, r.total_steps
