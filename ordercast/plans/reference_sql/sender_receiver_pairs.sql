SELECT trim(sender) AS sender, trim(receiver) AS receiver, count(DISTINCT txn_id) AS docs,
       min(source_insert_date) AS first_seen, max(source_insert_date) AS last_seen,
       coalesce(list_sort(list(DISTINCT trim(doc_code)) FILTER (WHERE doc_code IS NOT NULL)), []::VARCHAR[]) AS doc_codes
FROM edi_txn
WHERE source_insert_date IS NOT NULL AND receiver IS NOT NULL
GROUP BY 1, 2
