WITH {{partner_series}},
parts AS (
  SELECT tp_code, 'day_in_week' AS part, CAST(dayofweek(ds) + 1 AS INTEGER) AS value, y FROM series
  UNION ALL SELECT tp_code, 'mon', CAST(month(ds) AS INTEGER), y FROM series
  UNION ALL SELECT tp_code, 'hour', CAST(hour(ds) AS INTEGER), y FROM series)
SELECT tp_code, part, value, count(*) AS n_hours, sum(y) AS total, sum(y) / count(*) AS mean
FROM parts GROUP BY 1, 2, 3
