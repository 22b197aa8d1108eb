"""Spark session utilities: shared scratch storage, reliable checkpoints and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_COLLECTED_ROWS_CONF = "spark.metersift.maxCollectedRows"
DEFAULT_MAX_COLLECTED_ROWS = 1_000_000

_RUN_ID = uuid.uuid4().hex


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="metersift-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    run_dir = f"{get_shared_dir(spark)}/metersift-{_RUN_ID}"
    fs, hadoop_path = resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that reads of wide tables benefit from column pruning."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = scratch_folder(spark, purpose)
    try:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def simultaneous_tasks(spark: SparkSession) -> int:
    """Return the task limit for a barrier stage, or 1 under dynamic allocation, where Spark disallows such stages."""
    if (
        spark.sparkContext.getConf()
        .get("spark.dynamicAllocation.enabled", "false")
        .lower()
        == "true"
    ):
        return 1
    jvm_sc = spark.sparkContext._jsc.sc()
    return max(
        1,
        jvm_sc.maxNumConcurrentTasks(
            jvm_sc.resourceProfileManager().defaultResourceProfile()
        ),
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the context exits."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect model state or a report. Raise rather than truncate above the ``MAX_COLLECTED_ROWS_CONF`` limit."""
    limit = int(
        df.sparkSession.conf.get(
            MAX_COLLECTED_ROWS_CONF, str(DEFAULT_MAX_COLLECTED_ROWS)
        )
    )
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit} {description}; if that is right, raise {MAX_COLLECTED_ROWS_CONF}"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from fitted values, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, tasks: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
