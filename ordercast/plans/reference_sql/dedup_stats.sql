SELECT DISTINCT sender, ds, orders FROM txn_stats
