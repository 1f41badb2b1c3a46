WITH {{partner_series}}
SELECT tp_code, ds, y, CAST(year(ds) AS INTEGER) AS year, CAST(dayofweek(ds) + 1 AS INTEGER) AS day_in_week,
       CAST(day(ds) AS INTEGER) AS day_in_mon, CAST(month(ds) AS INTEGER) AS mon,
       CAST(hour(ds) AS INTEGER) AS hour, strftime(ds, '%A') AS day
FROM series
