-- Training figures per completed block of total_steps / 10 steps.
WITH c AS (
  SELECT run_id, step, arg_max(loss, logged_at) AS loss, arg_max(n_examples, logged_at) AS n_examples,
         arg_max(n_correct, logged_at) AS n_correct, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(val_acc, logged_at) AS val_acc, max(logged_at) AS logged_at,
         CAST(count(DISTINCT logged_at) AS INTEGER) AS attempts
  FROM (SELECT DISTINCT * FROM train_steps) GROUP BY run_id, step
),
b AS (SELECT c.*, r.total_steps // 10 AS iv, (c.step - 1) // (r.total_steps // 10) + 1 AS blk
      FROM c JOIN train_runs r USING (run_id)),
last AS (SELECT run_id, max(step) AS last_step FROM c GROUP BY run_id)
SELECT b.run_id, b.blk * b.iv AS step, avg(loss) AS train_loss,
       100.0 * sum(n_correct) / sum(n_examples) AS train_acc,
       max(val_loss) FILTER (WHERE step = blk * iv) AS val_loss,
       max(val_acc) FILTER (WHERE step = blk * iv) AS val_acc
FROM b JOIN last l ON l.run_id = b.run_id
WHERE l.last_step >= b.blk * b.iv
GROUP BY b.run_id, b.blk, b.iv
