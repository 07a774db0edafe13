-- Per sweep, the run with the highest final validation accuracy, lowest id on ties.
WITH c AS (
  SELECT run_id, step, arg_max(loss, logged_at) AS loss, arg_max(n_examples, logged_at) AS n_examples,
         arg_max(n_correct, logged_at) AS n_correct, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(val_acc, logged_at) AS val_acc, max(logged_at) AS logged_at,
         CAST(count(DISTINCT logged_at) AS INTEGER) AS attempts
  FROM (SELECT DISTINCT * FROM train_steps) GROUP BY run_id, step
),
f AS (SELECT run_id, arg_max(step, step) AS step, arg_max(val_acc, step) AS val_acc
      FROM c WHERE val_acc IS NOT NULL GROUP BY run_id),
ranked AS (SELECT r.sweep_name, f.run_id, f.step, f.val_acc, r.total_steps, r.dense_units, r.lstm_units,
                  r.dropout_rate, r.l2_factor,
                  row_number() OVER (PARTITION BY r.sweep_name ORDER BY f.val_acc DESC, f.run_id) AS k
           FROM f JOIN train_runs r USING (run_id))
SELECT sweep_name, run_id, step, val_acc, total_steps, dense_units, lstm_units, dropout_rate, l2_factor
FROM ranked WHERE k = 1
