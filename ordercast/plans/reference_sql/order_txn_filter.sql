SELECT e.*
FROM edi_txn e
WHERE trim(e.sender) IN (SELECT i.edi_id FROM partner_ids i JOIN trading_partners p ON i.tp_id = p.tp_id
                         WHERE p.tp_code = 'TP100000')
  AND trim(e.doc_code) = '940'
  AND e.source_insert_date > TIMESTAMP '2023-06-30 12:00:00'
