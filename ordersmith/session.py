"""Where jobs keep intermediate tables and stream progress.

Intermediate tables and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private temporary folder, since there every task runs on
one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ordersmith-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/ordersmith/{name}-{uuid.uuid4().hex}"


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it lies on another kind of file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(folder).toUri().getPath() if system.getUri().getScheme() == "file" else None


#: Setting that removes the shuffle files of a query when it ends, instead of when its plan is garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables that stage() has written in this process and that are still there.
_staged: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage: later passes read the written rows instead of
    recomputing them, every pass sees the same rows, and a lost executor costs
    a re-read, not a re-run of the shuffles above.  The write's own shuffle files go
    as soon as it is done, so that a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _staged.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def remove_staged(result: DataFrame) -> int:
    """Remove the intermediate tables of this process but for those that ``result`` reads; returns how many.

    Call it once a result is written or is itself a staged table.  Other lazy results of
    the process that are still to be computed would miss their tables.
    """
    jvm, conf = result.sparkSession._jvm, result.sparkSession._jsc.hadoopConfiguration()
    used = result.inputFiles()
    done = [path for path in _staged if not any(path.rsplit("/", 1)[-1] in file for file in used)]
    for path in done:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
        _staged.remove(path)
    return len(done)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is there yet, and not for damage or a mismatch."""
    return error.getCondition() == "PATH_NOT_FOUND"


def finished_write(spark: SparkSession, path: str) -> bool | None:
    """True if a finished write sits at ``path``, False if a partial one, None if nothing."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if not is_missing(error):
            raise
    try:
        spark.read.text(path)
        return False
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
