"""Session helpers: building a session and finding the shared working folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "gastoflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_checkpoint_dir(spark)
    return spark


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below ``spark.checkpoint.dir`` when set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        spark.sparkContext.setCheckpointDir(root)


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(source: str) -> str:
    """A short stable tag naming the layers built from one source folder."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
