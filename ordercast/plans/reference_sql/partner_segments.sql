WITH {{partner_lookup}},
orders AS (
  SELECT DISTINCT e.txn_id, trim(e.sender) AS sender, e.source_insert_date AS ts
  FROM edi_txn e JOIN doc_codes d ON trim(e.doc_code) = d.doc_code
  WHERE d.is_order AND e.source_insert_date IS NOT NULL),
mapped AS (
  SELECT l.tp_code, o.txn_id, o.ts FROM orders o JOIN partner_lookup l
    ON o.sender = l.edi_id AND l.valid_from <= CAST(o.ts AS DATE)
   AND (l.valid_to IS NULL OR CAST(o.ts AS DATE) < l.valid_to)),
hist AS (SELECT tp_code, min(ts) AS first_order, max(ts) AS last_order, count(*) AS orders FROM mapped GROUP BY 1)
SELECT tp_code, first_order, last_order, orders,
       CASE WHEN last_order < TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 365 DAY THEN 'churned'
            WHEN first_order >= TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 365 DAY THEN 'new'
            WHEN orders >= 10 THEN 'loyal'
            ELSE 'regular' END AS segment
FROM hist
