"""Where jobs put the files they make.

Jobs that must write (reports, loaded tables, stream state) write under the
shared folder the cluster names in ``spark.checkpoint.dir``, read from the
session. Only a local-mode session without that setting gets a fresh local
folder of its own, set as its checkpoint folder for the rest of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local sessions only."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or spark.conf.get(_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/creditflow/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a frame reading it.

    Used where one expensive intermediate feeds several branches of a plan:
    Spark would otherwise compute it once per branch. The written copy also
    cuts the lineage, so a lost executor never forces recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
