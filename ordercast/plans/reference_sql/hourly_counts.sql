WITH {{sender_hours}}
SELECT sender, ds, orders FROM sender_hours
