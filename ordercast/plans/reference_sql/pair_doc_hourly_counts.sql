SELECT trim(sender) AS sender, trim(receiver) AS receiver, trim(doc_code) AS doc_code,
       date_trunc('hour', source_insert_date) AS ds, count(DISTINCT txn_id) AS docs
FROM edi_txn
WHERE source_insert_date IS NOT NULL
GROUP BY 1, 2, 3, 4
