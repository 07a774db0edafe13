-- Index of the largest score, lowest index on ties; null for malformed score lists.
SELECT pred_id, model_name, example_id,
       CASE WHEN scores IS NOT NULL AND len(scores) = (CASE WHEN task = 'binary' THEN 2 ELSE 5 END)
                 AND NOT list_bool_or(list_transform(scores, lambda x: x IS NULL OR isnan(x)))
            THEN CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS pred
FROM predictions WHERE task IN ('binary', 'multiclass')
