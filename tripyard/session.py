"""Session creation and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources import fs


def get_session(app_name: str = "tripyard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Cluster sizing (shuffle partitions, file split size, memory) belongs to the
    cluster's spark-defaults; pass overrides through ``conf``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Local sessions without one get a fresh temporary folder; a cluster session
    without one is an error, since executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripyard-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripyard/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() usable (sets a local folder only when unset, as in tests)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def materialize(df):
    """Write a (small) intermediate result to the shared checkpoint folder and read
    it from there, so a report that uses it several times scans the fact once and
    a lost executor does not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Staged:
    """Rows of any number, written once as Parquet to a new folder of the shared work area.

    ``with Staged(df, "purpose") as rows`` reads them from there, as often as needed and
    only the columns needed; the folder is removed when the block ends.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self.spark, self.schema = df.sparkSession, df.schema
        self.path = fresh_work_dir(self.spark, purpose)
        df.write.parquet(self.path)

    def __enter__(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def __exit__(self, *_: object) -> None:
        fs.delete_folder(self.spark, self.path)


def object_store_settings(endpoint: str | None = None, path_style_access: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible store through Hadoop's s3a connector.

    Credentials come from the standard AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY
    environment variables, never from code.  Pass the result as ``conf`` to
    ``get_session``; the hadoop-aws jar must be on the classpath.
    """
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style_access else "false",
    }
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if os.environ.get("AWS_ACCESS_KEY_ID"):
        conf["spark.hadoop.fs.s3a.access.key"] = os.environ["AWS_ACCESS_KEY_ID"]
    if os.environ.get("AWS_SECRET_ACCESS_KEY"):
        conf["spark.hadoop.fs.s3a.secret.key"] = os.environ["AWS_SECRET_ACCESS_KEY"]
    return conf
