WITH {{partner_lookup}},
orders AS (
  SELECT e.txn_id, trim(max(e.sender)) AS sender, max(e.source_insert_date) AS ts, max(e.amount) AS amount
  FROM edi_txn e JOIN doc_codes d ON trim(e.doc_code) = d.doc_code
  WHERE d.is_order AND e.source_insert_date IS NOT NULL
  GROUP BY 1),
mapped AS (
  SELECT l.tp_code, o.txn_id, o.ts, o.amount FROM orders o JOIN partner_lookup l
    ON o.sender = l.edi_id AND l.valid_from <= CAST(o.ts AS DATE)
   AND (l.valid_to IS NULL OR CAST(o.ts AS DATE) < l.valid_to)),
base AS (
  SELECT tp_code, CAST(DATE '2024-01-01' - CAST(max(ts) AS DATE) AS INTEGER) AS recency_days,
         count(*) AS frequency, coalesce(sum(amount), 0.0) AS monetary
  FROM mapped GROUP BY 1),
n AS (SELECT count(*) AS n FROM base)
SELECT tp_code, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM base
