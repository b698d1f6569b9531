"""Session-level helpers: shared work folders, size-checked broadcasts, materialisation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that is broadcast to every executor.  Sides above it
# take the shuffle path instead.
BROADCAST_ROW_LIMIT = 200_000


# Folders that this process wrote.  Nothing else is ever removed.
_written: set[str] = set()


def mark_written(path: str) -> None:
    """Remember that this process wrote the folder ``path``, so that it may remove it later."""
    _written.add(path)


def move_written(spark: SparkSession, path: str, target: str) -> bool:
    """Rename a folder; what this process wrote is still its own under the new name."""
    fs, source = fs_path(spark, path)
    if not fs.rename(source, fs_path(spark, target)[1]):
        return False
    if path in _written:
        _written.remove(path)
        _written.add(target)
    return True


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove the folder ``path`` if this process wrote it; says whether it is gone."""
    fs, target = fs_path(spark, path)
    if path in _written:
        fs.delete(target, True)
        _written.remove(path)
    return not fs.exists(target)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes between stages.

    It is the folder named by ``spark.checkpoint.dir``.  When the session has
    none, a folder under the session's warehouse directory is used and also
    registered as the checkpoint folder, so that it is shared storage whenever
    the warehouse is.  A warehouse on local disks is no shared storage, so on a
    cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        scheme, found, _ = warehouse.partition(":")
        if not local and (scheme == "file" or not found):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = warehouse.rstrip("/") + "/_foodseg_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into :func:`work_root`; returns that folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/foodseg/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under a fresh work folder and read it back.

    This cuts the lineage: later stages read the written table, so a lost
    executor costs a re-read instead of a recomputation of the whole plan, and
    every later pass sees exactly the same rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``limit`` rows, else leave it to a shuffle join.

    The count runs on the small side only; it is the size check that every
    broadcast in this library goes through.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def fs_path(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` for ``path`` (any scheme the cluster reads)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` beside the table at ``path`` and put it there by renaming.

    The table that was there stays beside it as ``{path}.before-{id}``, so that readers
    who have it open can finish.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}.new-{mark}")
    fs, target = fs_path(spark, path)
    if fs.exists(target) and not fs.rename(target, fs_path(spark, f"{path}.before-{mark}")[1]):
        raise RuntimeError(f"could not move the table at {path} aside")
    fs.mkdirs(target.getParent())
    if not fs.rename(fs_path(spark, f"{path}.new-{mark}")[1], target):
        raise RuntimeError(f"could not put the new table at {path}")
