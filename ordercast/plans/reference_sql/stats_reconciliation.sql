WITH {{sender_hours}},
stored AS (SELECT trim(sender) AS sender, ds, max(orders) AS stored FROM txn_stats GROUP BY 1, 2),
lim AS (SELECT (SELECT min(ds) FROM sender_hours) AS lo, (SELECT max(ds) FROM txn_stats) AS hi),
s AS (SELECT * FROM stored WHERE ds >= (SELECT lo FROM lim) AND ds < (SELECT hi FROM lim)),
r AS (SELECT sender, ds, orders AS recounted FROM sender_hours
      WHERE sender IN (SELECT sender FROM stored)
        AND ds >= (SELECT lo FROM lim) AND ds < (SELECT hi FROM lim))
SELECT coalesce(s.sender, r.sender) AS sender, coalesce(s.ds, r.ds) AS ds, s.stored, r.recounted
FROM s FULL OUTER JOIN r ON s.sender = r.sender AND s.ds = r.ds
WHERE s.stored IS DISTINCT FROM r.recounted
