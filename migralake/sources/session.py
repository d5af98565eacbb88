"""Session construction and the shared checkpoint folder.

Jobs never pick a storage folder on their own: lineage is cut with reliable
checkpoints written under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode (tests, a laptop)
do we create a private folder for it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution for runtime re-planning and
# skew splitting, UTC so dates never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "migralake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs expect.

    Without ``shuffle_partitions``, the number that the cluster is set to stays.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring the context if needed.

    Order of preference: a folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting. Without either, local sessions get a fresh
    private folder; cluster sessions fail, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="migralake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running numbering jobs")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for intermediate tables of one run."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a scratch folder and read back, for plans that several branches read."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
