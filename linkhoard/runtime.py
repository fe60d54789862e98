"""Session settings and the shared work folder for snapshots.

Jobs that change the collection write their results as new snapshot folders.
They are written below the folder named by ``spark.checkpoint.dir`` (a shared
file system on a cluster) unless the caller passes an explicit output folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry.  Adaptive execution
# re-plans joins at runtime (broadcasting only sides measured to be small),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "linkhoard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A single-machine session (``local[...]``) without one gets a private
    temporary folder; a cluster session without one is an error, because
    checkpoints must survive the loss of any executor's disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkhoard-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    With ``out_dir`` the caller owns the location; otherwise a unique folder
    below the checkpoint root is used so concurrent runs never collide.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/linkhoard/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Use ``folder`` for checkpoints only when the session names none (local runs, tests)."""
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(folder)


def stored(df):
    """``df`` written once to the reliable checkpoint folder, lineage cut.

    Used where a result is read by several later steps or where recomputing
    it could differ (sampled range bounds); a lost executor re-reads the
    stored files instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(df, *keys):
    """``df`` dealt out by ``keys`` to ``spark.sql.shuffle.partitions`` tasks.

    Adaptive execution merges other shuffles until there is about one task for
    each core, and such a task grows with the collection.  It leaves these
    partitions, and those joined to them, as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
