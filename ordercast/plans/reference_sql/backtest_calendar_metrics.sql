WITH {{partner_series}}, {{folds}},
train AS (SELECT c.tp_code, c.cutoff, s.ds, s.y FROM cutoffs c JOIN series s
          ON s.tp_code = c.tp_code AND s.ds <= c.cutoff),
cell AS (SELECT tp_code, cutoff, dayofweek(ds) AS dow, hour(ds) AS h, avg(y) AS m FROM train GROUP BY 1, 2, 3, 4),
overall AS (SELECT tp_code, cutoff, avg(y) AS m FROM train GROUP BY 1, 2),
pred AS (
  SELECT f.tp_code, f.cutoff, f.ds, f.y, coalesce(c.m, o.m) AS yhat,
         CAST(ceil((epoch(f.ds) - epoch(f.cutoff)) / 3600.0 / 24.0) AS INTEGER) AS horizon_day
  FROM folds f
  LEFT JOIN cell c ON c.tp_code = f.tp_code AND c.cutoff = f.cutoff AND c.dow = dayofweek(f.ds) AND c.h = hour(f.ds)
  LEFT JOIN overall o ON o.tp_code = f.tp_code AND o.cutoff = f.cutoff)
SELECT tp_code, horizon_day, count(*) AS n, avg((y - yhat) ^ 2) AS mse, sqrt(avg((y - yhat) ^ 2)) AS rmse,
       avg(abs(y - yhat)) AS mae, avg(abs(y - yhat) / abs(y)) AS mape, median(abs(y - yhat) / abs(y)) AS mdape,
       avg(2 * abs(y - yhat) / (abs(y) + abs(yhat))) AS smape
FROM pred GROUP BY 1, 2
