"""Session settings the jobs rely on, and where they keep their written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for hour and minute buckets, and adaptive
# execution so shuffle sizes and skewed joins are re-planned at run time. Broadcasts are
# not chosen from file-size estimates (a compressed file can expand many times in memory);
# adaptive execution turns a join into a broadcast only after the side's shuffle has run
# and its size is measured under the limit. Streaming state lives on the executors' disks, not
# in their heaps, and a batch saves only what it changed.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options listed in RECOMMENDED_CONF on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Written tables and streaming checkpoints go below it, so every executor of a cluster
    can reach them. A job never falls back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local-mode session.

    Stages that run Python on executors (the block decoder, the address encoders) need the
    package there. On a cluster it is deployed with the application (spark-submit
    --py-files or an installed wheel) and nothing happens here. In local mode the worker
    processes do not see the driver's import path, so the package is zipped once on this
    machine and added with addPyFile.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pyfiles-"), "ledgerlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where a result feeds several later steps or an iteration: the plan runs once,
    the files are columnar and compressed, and the lineage of what follows starts at the
    written table, so a lost executor recomputes only from there.
    """
    path = run_folder(df.sparkSession, f"stage/{label}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
