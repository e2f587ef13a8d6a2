"""Where jobs write: the shared folder the cluster names for checkpoints.

On a cluster ``spark.checkpoint.dir`` points at shared storage that every
executor can reach; exports, job tables and stream checkpoints live under it.
Only a local session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set up locally if missing)."""
    path = spark.conf.get(_CONF, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running jobs on a cluster")
        path = tempfile.mkdtemp(prefix="slicewise-")
        spark.conf.set(_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "slicewise", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers of the subfolders named ``<prefix><number>``, in order; none if the folder is missing."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries]
    return sorted(int(name[len(prefix) :]) for name in names if name.startswith(prefix))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the same run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
