"""Session helpers and the shared working folder.

Jobs that must write intermediate or result tables (upserts, streaming sinks, lineage cuts)
put them under the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
The folder is read from the session; only local runs and tests set one themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "burnline",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution stays on so that skewed joins are split and small shuffle outputs are
    turned into broadcasts at run time, based on their measured size. The session time zone is
    UTC because every stored timestamp holds UTC wall time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The configured ``spark.checkpoint.dir`` wins. ``fallback`` is used only when the session
    names none (local runs and tests).
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    folder = configured or fallback
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/burnline-{label}-{uuid.uuid4().hex[:12]}"
