"""Shared folders and file-system checks through Hadoop's FileSystem API.

Jobs write their ledgers, batches and checkpoints under a folder that every
executor can reach. The session names it in ``spark.checkpoint.dir``; when that
is unset, a folder under ``spark.sql.warehouse.dir`` is used and registered as
the checkpoint folder, so ``DataFrame.checkpoint()`` lands on the same storage.
On a cluster that folder may not be on a local disk.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tidemark_checkpoints"
        require_shared(spark, configured, sc.master)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def require_shared(spark: SparkSession, path: str, master: str) -> None:
    """Raise when executors on other machines could not see ``path``."""
    fs, _ = _fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file" and not master.startswith("local"):
        raise ValueError(f"{path} is on one machine's disk; set spark.checkpoint.dir to a folder that all executors share")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file not hidden by a leading ``_`` or ``.``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``, sorted; empty when it is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder within one file system."""
    fs, src_p = _fs_and_path(spark, src)
    _, dst_p = _fs_and_path(spark, dst)
    if not fs.rename(src_p, dst_p):
        raise OSError(f"could not move {src} to {dst}")


def move_files(spark: SparkSession, src: str, dst: str) -> None:
    """Move the data files of a folder into another one; can be repeated if it stopped midway."""
    for name in list_child_names(spark, src):
        if name.startswith("part-"):
            move_path(spark, f"{src}/{name}", f"{dst}/{name}")


def publish_file(spark: SparkSession, src: str, dst: str) -> bool:
    """Give the file ``src`` the name ``dst`` if nothing has that name; of several writers, exactly one gets True.

    Needs a file system whose rename refuses an existing target in one step, as HDFS does. On a
    local disk a hard link does that, since a rename there would replace the target.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, dst)
    fs.mkdirs(target.getParent())
    if fs.getUri().getScheme() != "file":
        return not fs.exists(target) and fs.rename(jvm.org.apache.hadoop.fs.Path(src), target)
    local = lambda path: fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)).toUri().getPath()
    try:
        os.link(local(src), local(dst))
    except FileExistsError:
        return False
    return True


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling function has just made for itself under a random name."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, but the copy is
    columnar and compressed, so later reads are cheaper. Values computed while
    writing (row positions, partition numbers) are kept as written, so every
    later use of the result sees the same rows, even after executors are lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
