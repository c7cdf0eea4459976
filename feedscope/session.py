"""Session construction and the shared work folder.

Jobs that persist intermediate state (streams, iterative graph jobs, exports)
write below the folder the cluster names in ``spark.checkpoint.dir``.  Only
callers that run outside a cluster (tests, local runs) set it themselves.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "feedscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Graph jobs checkpoint every round; Spark removes the files of rounds no longer in use.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A single-machine session (``local``
    master) without it gets a fresh private folder, recorded as the context's
    checkpoint folder so every later job of the session shares it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedscope-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints land in the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable by Python workers of the session, once per context.

    Jobs that run Python on executors (pandas UDFs, stateful pandas operators)
    call this; it zips the installed package and adds it with ``addPyFile``, so
    executors need no separate installation.
    """
    sc = spark.sparkContext
    if getattr(sc, "_feedscope_shipped", False):
        return
    import feedscope
    pkg = Path(feedscope.__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="feedscope-lib-")) / "feedscope.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, Path("feedscope") / f.relative_to(pkg))
    sc.addPyFile(str(archive))
    sc._feedscope_shipped = True
