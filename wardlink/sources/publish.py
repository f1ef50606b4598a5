"""Publishing outputs whole: write to a hidden staging folder, then rename into place.

Readers of `<out>/<name>` see either nothing or a complete output, never a
half-written one. A finished output (its `_SUCCESS` marker present) is kept
as it is when a stopped release is started again, so a rerun neither doubles
nor rewrites it. Staging folders start with `_`, which Spark and Hadoop
readers skip.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlink import rules


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """`path` with its file system and from its root, as a catalog needs it: there a relative path begins elsewhere."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished Spark output (its `_SUCCESS` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_version(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    """Short name for the present state of the input tables and of the rule data.

    It changes when a file of a table is added, removed or rewritten (path, size
    and modification time), so outputs made from other inputs are not taken for finished ones.
    """
    state = [tables_dir.rstrip("/"), inspect.getsource(rules)]
    for table in tables:
        fs, path = _fs(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")
        files = fs.listFiles(path, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        state += sorted(found)
    return hashlib.sha1("\n".join(state).encode("utf-8")).hexdigest()[:16]


def publish(spark: SparkSession, out_dir: str, name: str, write: Callable[[str], None]) -> tuple[str, bool]:
    """Run `write(staging_path)` and move the finished folder to `<out_dir>/<name>`.

    Returns (final path, whether it was written now). A complete output that
    already exists is kept; an incomplete one is an error, as it was not
    made by this library's publish step.
    """
    out_dir = out_dir.rstrip("/")
    final = f"{out_dir}/{name}"
    if is_complete(spark, final):
        return final, False
    if exists(spark, final):
        raise RuntimeError(f"{final} exists without a _SUCCESS marker; move it away before publishing")
    staging = f"{out_dir}/_staging/{name}-{uuid.uuid4().hex}"
    write(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        if is_complete(spark, final):
            return final, False
        raise RuntimeError(f"could not move {staging} to {final}")
    return final, True


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line in every part file, columns in DataFrame order, UTF-8."""
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode(mode).options(**keep).option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by `write_csv` with an explicit schema.

    A null is written as nothing and an empty string as two quotes; naming a
    null value that no text holds keeps them apart.
    """
    return spark.read.schema(schema).options(multiLine=True, header=True, escape='"', nullValue="\0").csv(path)
