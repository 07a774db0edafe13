-- Linear stand-in logits [0, -0.5 + sum w_i f_i] with w_i = (i - 15.5) / 16, and their argmax.
WITH s AS (
  SELECT feature_id, split,
         -0.5 + list_sum(list_transform(range(0, 32), lambda i: (i - 15.5) / 16 * CAST(features[i + 1] AS DOUBLE))) AS logit
  FROM backbone_features
)
SELECT feature_id, split, [0.0, logit] AS scores, CAST(logit > 0 AS INTEGER) AS pred FROM s
