"""File-system helpers for versioned outputs, through Hadoop's FileSystem API.

Everything goes through the session's Hadoop configuration, so the same
code works on a local disk, HDFS or an object store.  These helpers only
create, list and read small marker files and remove folders that the caller
itself created earlier in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a hidden temporary, then rename.

    A marker that already exists is kept as it is (it records the same
    commit); only this call's temporary file is removed then.
    """
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return
    if not fs.rename(tmp, p):
        raise IOError(f"could not publish {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never called on input paths)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan: it
    is computed once, its lineage is cut (a lost executor recomputes nothing
    upstream), and the re-read carries exact size statistics for the join
    planner.
    """
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
