WITH {{partner_series}},
ranked AS (SELECT tp_code, ds, row_number() OVER (PARTITION BY tp_code ORDER BY ds) - 1 AS pos FROM series),
st AS (SELECT tp_code, min(ds) AS first_ds, max(ds) AS last_ds,
              CAST(floor(0.8 * count(*)) AS BIGINT) AS h FROM series GROUP BY 1),
picks AS (
  SELECT tp_code, first_ds, last_ds, h, least(25, h - 1) AS s,
         unnest(generate_series(1, least(25, h - 1))) AS j
  FROM st WHERE least(25, h - 1) >= 1)
SELECT p.tp_code, CAST(p.j AS INTEGER) AS j, r.ds,
       (epoch(r.ds) - epoch(p.first_ds)) / (epoch(p.last_ds) - epoch(p.first_ds)) AS t
FROM picks p JOIN ranked r
  ON r.tp_code = p.tp_code AND r.pos = CAST(round_even(p.j * (p.h - 1) / p.s, 0) AS BIGINT)
