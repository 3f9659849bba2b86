"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_READS = 32


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def literal_path(uri: str) -> str:
    """Decode a URI from `inputFiles` and escape glob characters so Spark reads it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in arbitrary order, or nothing if it is missing."""
    fs, hadoop_path = _locate(spark, directory)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on any file system or object store."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _locate(spark, path), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths created by this process."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit or by `remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"lanewise-{uuid.uuid4().hex}")
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_first_lines(
    spark: SparkSession, uris: Sequence[str], encoding: str
) -> list[str]:
    """Read the first line of each text file, decompressing it if needed.

    `uris` must be in the format returned by `inputFiles`. A trailing CRLF is preserved.
    """
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    uri_cls, path_cls = java.net.URI, hadoop.fs.Path
    scanner_cls = java.util.Scanner
    conf = spark._jsc.hadoopConfiguration()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_first_line(uri: str) -> str:
        hadoop_path = path_cls(uri_cls(uri))
        codec = codec_factory.getCodec(hadoop_path)
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return (
                scanner_cls(stream, encoding).findWithinHorizon(r"[^\r\n]*(\r\n)?", 0)
                or ""
            )
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(pool.map(read_first_line, uris))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job.

    For a scan, this is the file size scaled to the selected columns. For a join, it is the product
    of both sides, so a derived DataFrame must be materialized before it can be considered small.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
