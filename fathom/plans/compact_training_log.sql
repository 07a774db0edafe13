-- One row per run and step from its latest attempt.
WITH c AS (
  SELECT run_id, step, arg_max(loss, logged_at) AS loss, arg_max(n_examples, logged_at) AS n_examples,
         arg_max(n_correct, logged_at) AS n_correct, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(val_acc, logged_at) AS val_acc, max(logged_at) AS logged_at,
         CAST(count(DISTINCT logged_at) AS INTEGER) AS attempts
  FROM (SELECT DISTINCT * FROM train_steps) GROUP BY run_id, step
)
SELECT * FROM c
