SELECT txn_id, min(source_insert_date) AS source_insert_date
FROM edi_txn
WHERE source_insert_date IS NOT NULL
  AND source_insert_date <= (SELECT max(source_insert_date) FROM txn_mirror)
  AND txn_id NOT IN (SELECT txn_id FROM txn_mirror)
GROUP BY 1
