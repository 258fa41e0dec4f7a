"""Helpers for small files and directory listings on any file system Spark supports."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from casemill.errors import OutputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with its scheme and authority, so other clients resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def scanned_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the input files of `rows`, or None if Spark reports none."""
    spark = rows.sparkSession
    fs_paths = (
        _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
        for uri in rows.inputFiles()
    )
    return (
        sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)
        or None
    )


def safe_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` contains only previous output.

    Spark's overwrite mode deletes everything at the path, so a typo could wipe an entire project
    folder. Raises `OutputError` if the path contains anything other than Spark's part files.
    """
    prefix = f"{partition_by}=" if partition_by else "part-"
    for name in list_names(rows.sparkSession, path):
        if not name.startswith(prefix):
            raise OutputError(f"Refusing to replace {path}, which holds {name}")
    writer = rows.write.mode("overwrite")
    if partition_by:
        return writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    return writer


def entry_name(spark: SparkSession, folder: str, file_uri: str) -> Column:
    """Map a column of file URIs under `folder` to their top-level names, as in `list_names`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    segment = F.split(F.parse_url(file_uri, F.lit("PATH")), "/")[depth + 1]
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def text_table(spark: SparkSession, **columns: list[str]) -> DataFrame:
    """Create a small DataFrame of string columns, such as a directory listing."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a file's lines, including their trailing newlines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream, remainder = fs.open(hadoop_path), b""
    try:
        while chunk := stream.readNBytes(2**16):
            *lines, remainder = (remainder + bytes(chunk)).split(b"\n")
            yield from (f"{line.decode()}\n" for line in lines)
        yield remainder.decode()
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
