"""Where jobs write what they materialise.

Jobs that write tables (series, quarantine, snapshots, models, stream checkpoints) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for what they write"
        )
    local = tempfile.mkdtemp(prefix="sensorlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/sensorlake/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
