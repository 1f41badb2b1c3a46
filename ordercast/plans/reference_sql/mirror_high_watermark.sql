SELECT max(source_insert_date) AS mark,
       count(*) FILTER (WHERE source_insert_date = (SELECT max(source_insert_date) FROM txn_mirror)) AS rows_at_mark
FROM txn_mirror
