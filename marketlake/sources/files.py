"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system Spark itself can write to (local, HDFS, object
stores), because they go through the session's Hadoop configuration.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_made: set[str] = set()  # folders that this process has written and may remove
_naming = threading.Lock()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path``, sorted; [] if absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has completed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` that are not hidden, sorted; [] if absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())
    return sorted(n for n in names if not n.startswith((".", "_")))


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file whole; False, and no change, if there is one of this name."""
    jvm, (fs, target) = spark.sparkContext._jvm, _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        with _naming:  # local file systems first look, then rename
            context.rename(draft, target, never_replace)
        return True
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
            raise
        return False


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def made(path: str) -> None:
    """Remember a folder that this process has written."""
    _made.add(path)


def is_made(path: str) -> bool:
    return path in _made


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written, or one inside it; refuses any other."""
    if path not in _made and path.rpartition("/")[0] not in _made:
        raise PermissionError(f"{path} was not written by this process")
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
    _made.discard(path)
