WITH {{sender_hours}}
SELECT sender, ds, strftime(ds, '%Y-%m-%d %H:%M:%S') AS long_label, strftime(ds, '%y-%b-%d %H') AS short_label,
       strptime(strftime(ds, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS parsed
FROM sender_hours
