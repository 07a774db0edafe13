-- Row-wise MAE and the all-pairs value.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, example_id ORDER BY pred_id) AS k
                 FROM predictions WHERE task = 'ordinal' AND y_true IS NOT NULL AND value IS NOT NULL) WHERE k = 1
),
pairs AS (SELECT a.model_name, a.split, avg(abs(a.y_true - b.value)) AS mae_legacy
          FROM d a JOIN d b ON a.model_name = b.model_name AND a.split = b.split GROUP BY a.model_name, a.split)
SELECT model_name, split, count(*) AS n, avg(abs(y_true - value)) AS mae, any_value(p.mae_legacy) AS mae_legacy
FROM d JOIN pairs p USING (model_name, split) GROUP BY model_name, split
