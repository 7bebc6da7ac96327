"""Small file-system actions through Hadoop's FileSystem API (HDFS, S3, local).

Used for completion markers and existence checks of build folders. Markers are
written last, after the outputs they vouch for have committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = path_and_fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if the file exists."""
    p, fs = path_and_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def commit_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text`` in one step, so that no reader sees a part of it; fails if it exists."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    (source, fs), (target, _) = path_and_fs(spark, draft), path_and_fs(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    p, fs = path_and_fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = path_and_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of the files directly in ``path`` (none when it does not exist)."""
    p, fs = path_and_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((str(s.getPath().getName()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p) if s.isFile())


def count_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Data files directly in ``path`` (names not starting with ``_`` or ``.``)."""
    p, fs = path_and_fs(spark, path)
    if not fs.exists(p):
        return 0
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
    return sum(1 for n in names if not n.startswith(("_", ".")) and n.endswith(suffix))
