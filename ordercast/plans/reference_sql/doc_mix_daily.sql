WITH d AS (
  SELECT DISTINCT CAST(source_insert_date AS DATE) AS day, trim(doc_code) AS doc_code, txn_id
  FROM edi_txn WHERE source_insert_date IS NOT NULL),
per_day AS (SELECT day, count(DISTINCT txn_id) AS n FROM d GROUP BY 1)
SELECT d.day, d.doc_code, count(*) AS docs, count(*) / max(p.n) AS share
FROM d JOIN per_day p ON d.day = p.day
GROUP BY 1, 2
