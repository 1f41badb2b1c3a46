WITH {{sender_hours}}
SELECT sender, ds, orders, CAST(ds AS DATE) AS day FROM sender_hours
