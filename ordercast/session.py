"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "ordercast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # one model fit per core: no nested BLAS threads in the Python workers
               .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
               .config("spark.executorEnv.OMP_NUM_THREADS", "1")
               # streaming state (seen documents per hour) can be large: keep it in RocksDB
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on.

    Stored times carry no zone (``TIMESTAMP_NTZ``).  A few Spark functions
    (``date_trunc``, streaming watermarks) work on zoned timestamps; with the
    session in UTC the round trip between the two types is the identity.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    else a folder inside the catalog's warehouse.  Jobs never fall back to a
    machine-local temporary folder: executors may be lost, so anything written
    mid-job has to live on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        # the warehouse is where the catalog keeps managed tables, so it is
        # shared storage wherever the catalog is usable
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ordercast_work"
    return path.rstrip("/")


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed location under the shared folder for a table a job keeps across runs."""
    return f"{shared_dir(spark)}/ordercast/tables/{name}"


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ordercast/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str, **options):
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage: consumers reuse the stored result instead of recomputing
    it, and a lost executor costs a re-read, not a recomputation.  ``options`` go to the Parquet
    writer, such as ``compression``.
    """
    path = new_work_path(df.sparkSession, job)
    df.write.parquet(path, **options)
    return df.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path
