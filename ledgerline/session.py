"""Session settings and the shared scratch area used by jobs that write.

Jobs that materialise intermediate tables, run streams or cut lineage write
below the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage (HDFS, object store); this module never
invents a machine-local folder there.  Only a local-mode session without a
checkpoint folder gets a fresh temporary one, which is what tests and a laptop
need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE coalesces small shuffles and splits
# skewed join partitions at run time; the session time zone only affects how
# timestamps print, since every job computes UTC dates explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Adaptive execution for the jobs of one micro-batch.

    A streaming query turns it off, because its state needs a fixed number of
    partitions.  What ``foreachBatch`` does with a batch has no state, and
    would write a small file per shuffle partition without it.
    """
    return setting(spark, "spark.sql.adaptive.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
