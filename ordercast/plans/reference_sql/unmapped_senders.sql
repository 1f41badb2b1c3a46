WITH {{partner_lookup}},
d AS (SELECT trim(sender) AS sender, CAST(source_insert_date AS DATE) AS day, source_insert_date AS ts, txn_id
      FROM edi_txn WHERE source_insert_date IS NOT NULL),
daily AS (SELECT sender, day, count(DISTINCT txn_id) AS docs, min(ts) AS first_seen, max(ts) AS last_seen
          FROM d GROUP BY 1, 2),
missing AS (SELECT * FROM daily x WHERE NOT EXISTS (
  SELECT 1 FROM partner_lookup l WHERE x.sender = l.edi_id AND l.valid_from <= x.day
     AND (l.valid_to IS NULL OR x.day < l.valid_to)))
SELECT sender, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(docs) AS BIGINT) AS docs,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM missing GROUP BY 1, 2
