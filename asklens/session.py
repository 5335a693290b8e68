"""Where jobs keep their own working files.

Jobs that must write before they can answer (models, streaming sinks and
checkpoints, lineage cuts) put those files under the shared folder the
session names in ``spark.checkpoint.dir``.  When a session leaves that
setting empty, the jobs use a ``_checkpoints`` folder inside the session's
warehouse (``spark.sql.warehouse.dir``), which a cluster also shares; the
library never picks a machine-local temporary folder on its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def app_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for this application, stable for the lifetime of the session."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "asklens", app, *parts])


def state_folder(spark: SparkSession, name: str, source: str, per_version: bool = False) -> str:
    """Where the job ``name`` over ``source`` keeps what must outlast the application.

    Every application with the same ``spark.checkpoint.dir`` gets the same folder.  A table stored
    as one file changes only by being replaced; with ``per_version`` the new file gets a new folder,
    so that a model or a stream position of the old one isn't taken for it.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    if per_version and is_file(spark, source):
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        source = f"{source}@{fs.getFileStatus(p).getModificationTime()}"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return "/".join([root.rstrip("/"), "asklens", "state", name, digest])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job."""
    return app_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix>N`` under ``path`` that are completely written, ascending."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path(path)):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(fs_path(path))]
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix)
                  and fs.exists(fs_path(f"{path}/{n}/_SUCCESS")))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream takes it: a folder, or a pattern that matches exactly one file."""
    return path[:-1] + "[" + path[-1] + "]" if is_file(spark, path) else path


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
