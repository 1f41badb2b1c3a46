SELECT DISTINCT * FROM (
  SELECT txn_id, sender, receiver, doc_code, source_insert_date, direction, status, control_no,
         file_name, byte_size, amount, line_count FROM txn_mirror
  UNION ALL
  SELECT txn_id, sender, receiver, doc_code, source_insert_date, direction, status, control_no,
         file_name, byte_size, amount, line_count FROM edi_txn)
