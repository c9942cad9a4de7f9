"""Where jobs keep the tables they persist, and small file-system helpers.

Persisted tables (current composites, quarantine, pixel tables, streaming
progress) live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting falls back
to a fresh temporary folder; a cluster session without it is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that persist tables need "
                "a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="urbanheat-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/urbanheat/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the shared root."""
    shared_root(spark)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when missing)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record committed batches)."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    out.close()


def move_file(spark: SparkSession, src: str, dst: str, replace: bool = False) -> None:
    """Rename ``src`` to ``dst``; with ``replace`` an older ``dst`` is replaced."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    if replace and fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
