"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "carespark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Shuffle partitions, memory and the checkpoint folder are left to the
    caller's cluster settings; ``conf`` overrides any of them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Lineage cuts leave files in the shared folder; this removes each
        # once no DataFrame needs it.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Replies of the hosted model may repeat a key; that is valid JSON.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, high-water marks and lineage cuts there, so
    that a lost executor or a restarted driver finds them again.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/carespark/{job}/{uuid.uuid4().hex}"
