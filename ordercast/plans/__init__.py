"""Named jobs: each binds operators to the stored tables of one data folder.

Every job is a function ``job(spark, data_dir) -> DataFrame``; the tables are
read from ``<data_dir>/<table>.parquet``.
"""
