"""Session helpers: a shared work folder for job outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Folder for intermediate and output tables of this application.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session leaves it unset (a local run or a test) is a fresh
    local folder created and registered as the checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="titlewave-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used to cut lineage at a stable point: the result no longer depends on
    recomputing upstream shuffles, so a lost executor re-reads the files. The schema is
    known, so no job has to read it from the files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
