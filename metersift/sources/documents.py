"""Read and write small JSON documents, such as manifests and job reports, on the cluster's file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from metersift.runtime import resolve_hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_entries(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the entries in ``directory`` that match a glob pattern. Return 0 if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory. Raise ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create or overwrite a small file and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return hadoop_path.toUri().toString()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file. Raise ``FileNotFoundError`` if it does not exist."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` as JSON, overwriting any existing file. Dates and times are serialized as ISO 8601."""
    write_bytes(
        spark,
        path,
        json.dumps(content, indent=2, default=lambda value: value.isoformat()).encode(),
    )


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file. Raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def read_latest_version(spark: SparkSession, directory: str) -> tuple[int, Any]:
    """Return the number and content of the latest version in ``directory``, or ``(0, None)`` if there is none."""
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/[0-9]*.json")
    sorted_statuses = fs.globStatus(pattern)
    if not sorted_statuses:
        return 0, None
    file_name = sorted_statuses[-1].getPath().getName()
    return int(file_name.removesuffix(".json")), read_json(
        spark, f"{directory}/{file_name}"
    )


def publish_version(
    spark: SparkSession, directory: str, version: int, content: Any
) -> None:
    """Atomically write ``content`` to ``directory`` as the given ``version``. Versions start at 1."""
    write_json_atomic(spark, f"{directory}/{version:08d}.json", content)
