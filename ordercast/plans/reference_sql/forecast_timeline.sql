WITH {{partner_series}}, {{saved_scores}},
clipped AS (
  SELECT tp_code, ds, greatest(yhat, 0.0) AS yhat, greatest(yhat + w, 0.0) AS yhat_upper,
         greatest(yhat - w, 0.0) AS yhat_lower FROM scores),
joined AS (
  SELECT c.tp_code, c.ds, c.yhat, c.yhat_upper, c.yhat_lower, s.y AS y_obs
  FROM clipped c LEFT JOIN series s ON s.tp_code = c.tp_code AND s.ds = c.ds
  WHERE c.ds BETWEEN TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 100 DAY
                 AND TIMESTAMP '2024-01-01 00:00:00' + INTERVAL 100 DAY)
SELECT tp_code, ds, yhat,
       CASE WHEN coalesce(y_obs, 0.0) > 0 THEN 0.0 ELSE yhat_upper END AS yhat_upper,
       yhat_lower, coalesce(y_obs, 0.0) AS y, y_obs IS NOT NULL AS is_observed
FROM joined
