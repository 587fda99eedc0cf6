"""Session helpers: where jobs keep their output, and fresh output folders.

Jobs never delete anything. Every write goes to a folder that did not exist
before (``new_run_dir``); "replacing" earlier output means that readers pick
the newest run (``latest_run_dir``). Run folder names sort by creation time.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without the
    setting gets a folder of its own; a cluster session must name one, since
    a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable per-job folder under the shared scratch folder."""
    return f"{shared_dir(spark).rstrip('/')}/marquee/{job}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under ``shared_dir``, for results that are
    both exported and returned."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(root: str) -> str:
    """A fresh, not yet existing folder under ``root`` that sorts after older runs."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{root.rstrip('/')}/{RUN_PREFIX}{stamp}{rest:09d}-{uuid.uuid4().hex[:8]}"


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def latest_run_dir(spark: SparkSession, root: str, complete: bool = False) -> str | None:
    """The newest run folder under ``root``, or None when there is none.

    With ``complete``, only runs whose Spark write finished (``_SUCCESS``
    present) count, so a write that failed halfway is never read.
    """
    runs = [d for d in list_dirs(spark, root) if d.startswith(RUN_PREFIX)]
    for run in reversed(runs):
        path = f"{root.rstrip('/')}/{run}"
        if not complete or path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (UTF-8) that must not exist yet.

    The text is written under a temporary name in the same folder and then
    renamed, so readers see either no file or the whole file.
    """
    p, fs = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path) if fs.exists(p) else OSError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small metadata file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_files(spark: SparkSession, root: str) -> list[str]:
    """Names of the files directly under ``root`` (sorted; hidden names skipped)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(".") and not n.startswith("_"))
