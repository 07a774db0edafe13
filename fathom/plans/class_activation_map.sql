-- Guided class-activation maps: positive-gradient channel weights, ReLU of 1 + weighted sum, min-max scaled.
WITH cells AS (
  SELECT DISTINCT image_id, layer, y, x, channel, CAST(activation AS DOUBLE) AS a,
         coalesce(CAST(gradient AS DOUBLE), 0.0) AS g
  FROM activations
),
w AS (SELECT image_id, layer, channel, avg(CASE WHEN a > 0 AND g > 0 THEN g ELSE 0.0 END) AS w
      FROM cells GROUP BY image_id, layer, channel),
cam AS (SELECT c.image_id, c.layer, c.y, c.x, greatest(0.0, 1.0 + sum(w.w * c.a)) AS cam
        FROM cells c JOIN w USING (image_id, layer, channel) GROUP BY c.image_id, c.layer, c.y, c.x)
SELECT image_id, layer, y, x, cam,
       CASE WHEN max(cam) OVER im > min(cam) OVER im
            THEN (cam - min(cam) OVER im) / (max(cam) OVER im - min(cam) OVER im) END AS heat
FROM cam WINDOW im AS (PARTITION BY image_id, layer)
