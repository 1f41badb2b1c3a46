WITH mark AS (SELECT max(ds) AS m FROM txn_stats),
old AS (SELECT trim(sender) AS sender, ds, max(orders) AS orders FROM txn_stats
        WHERE ds < (SELECT m FROM mark) GROUP BY 1, 2),
recount AS (SELECT trim(sender) AS sender, date_trunc('hour', source_insert_date) AS ds,
                   count(DISTINCT txn_id) AS orders
            FROM edi_txn
            WHERE trim(doc_code) = '940' AND source_insert_date >= (SELECT m FROM mark)
            GROUP BY 1, 2),
rollup AS (SELECT * FROM old UNION ALL SELECT * FROM recount),
{{partner_lookup}}
SELECT l.tp_code, r.ds, CAST(sum(r.orders) AS DOUBLE) AS y
FROM rollup r JOIN partner_lookup l
  ON r.sender = l.edi_id AND l.valid_from <= CAST(r.ds AS DATE)
 AND (l.valid_to IS NULL OR CAST(r.ds AS DATE) < l.valid_to)
GROUP BY 1, 2
