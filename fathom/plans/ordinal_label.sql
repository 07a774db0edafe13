-- Regression outputs rounded half-even and half-up, clipped to 0-4.
SELECT pred_id, model_name, example_id,
       CAST(least(greatest(round_even(value, 0), 0), 4) AS INTEGER) AS pred_even,
       CAST(least(greatest(floor(value + 0.5), 0), 4) AS INTEGER) AS pred_up
FROM predictions WHERE task = 'ordinal' AND value IS NOT NULL
