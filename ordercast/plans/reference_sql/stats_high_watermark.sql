SELECT max(ds) AS mark FROM txn_stats
