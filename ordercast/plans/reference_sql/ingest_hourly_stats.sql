WITH mark AS (SELECT max(ds) AS m FROM txn_stats),
old AS (SELECT trim(sender) AS sender, ds, max(orders) AS orders FROM txn_stats
        WHERE ds < (SELECT m FROM mark) GROUP BY 1, 2),
recount AS (SELECT trim(sender) AS sender, date_trunc('hour', source_insert_date) AS ds,
                   count(DISTINCT txn_id) AS orders
            FROM edi_txn
            WHERE trim(doc_code) = '940' AND source_insert_date >= (SELECT m FROM mark)
            GROUP BY 1, 2)
SELECT sender, ds, orders FROM old
UNION ALL
SELECT sender, ds, orders FROM recount
