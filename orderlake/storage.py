"""File system operations that the DataFrame API lacks, for any Hadoop-compatible URI."""

import uuid
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = ("_", ".")


class StoredFile(NamedTuple):
    """File metadata. ``name`` is a relative path and ``modified`` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, uri)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, uri: str) -> None:
    file_system, path = _resolve(spark, uri)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not exist."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_child_names(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or ``[]`` if it is missing."""
    file_system, path = _resolve(spark, uri)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(HIDDEN))


def list_files(spark: SparkSession, uri: str) -> list[StoredFile]:
    """Recursively list the files in an existing directory, sorted by relative path.

    Includes empty files and skips hidden ones.
    """
    file_system, root = _resolve(spark, uri)
    files, pending = [], [("", root)]
    while pending:
        prefix, directory = pending.pop()
        for status in file_system.listStatus(directory):
            path = status.getPath()
            if (name := path.getName()).startswith(HIDDEN):
                continue
            if status.isDirectory():
                pending.append((f"{prefix}{name}/", path))
            else:
                size = status.getLen()
                modified = status.getModificationTime()
                files.append(StoredFile(prefix + name, size, modified))
    return sorted(files)


def list_file_paths(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Recursively list the files in ``folders``, which must exist.

    The ``levels`` column holds each file's URI segments relative to ``root``. Includes empty files
    and skips hidden ones. Uses Spark's file index, which lists many directories in parallel tasks
    and, unlike a scan, reports empty files.
    """
    file_system, path = _resolve(spark, root)
    index_df = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    # Keep the paths in the JVM, since fetching them takes one Py4J call each.
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    sc = spark.sparkContext
    paths_rdd = sc._jsc.sc().parallelize(
        to_scala_seq(index_df._jdf.inputFiles()),
        sc.defaultParallelism,
        encoder.clsTag(),
    )
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    )
    root_pattern = (
        f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{file_system.makeQualified(path).depth()}}}/"
    )
    levels_df = paths_df.select(
        F.split(F.regexp_replace("value", root_pattern, ""), "/").alias("levels")
    )
    return levels_df.filter(
        ~F.exists("levels", lambda name: name.substr(1, 1).isin(*HIDDEN))
    )


def glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the full path of each entry matching a glob to its size in bytes."""
    file_system, path = _resolve(spark, pattern)
    matches = file_system.globStatus(path) or ()
    return {status.getPath().toString(): status.getLen() for status in matches}


def find_max_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    file_system, path = _resolve(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = _resolve(spark, uri)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, uri).decode()


def publish_text(spark: SparkSession, uri: str, text: str) -> bool:
    """Atomically create a small text file. Return False if the path already exists."""
    file_system, path = _resolve(spark, uri)
    _, temp_path = _resolve(
        spark, f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    return not file_system.exists(path) and file_system.rename(temp_path, path)


def _resolve(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
