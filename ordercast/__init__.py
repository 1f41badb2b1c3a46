"""ordercast: order-volume analytics and forecasting on Apache Spark.

The package turns an EDI transaction log into hourly series per trading partner,
keeps those series up to date incrementally (in batches or as a stream), fits a
seasonal trend model per series in parallel on the executors, and publishes
forecasts, accuracy figures, backtests, report tables and partner segments.

Layout:

* ``sources``    readers with declared schemas, sinks (files, catalog, JDBC)
* ``functions``  column expressions: time arithmetic, calendar, Fourier terms,
                 US holidays, error metrics
* ``operators``  DataFrame-to-DataFrame building blocks
* ``forecast``   the per-series seasonal trend model: fitting, scoring, backtests
                 and alternative forecasters
* ``streaming``  Structured Streaming versions of the ingestion jobs
* ``plans``      named jobs that bind the operators to the stored tables
"""

__version__ = "0.1.0"
