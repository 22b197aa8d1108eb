"""Parquet tables with atomic commits for incremental jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metersift.functions.sql import format_column_list, quote
from metersift.runtime import collect_small
from metersift.sources.documents import publish_version, read_latest_version

# Compaction threshold: this many parts covering the same number of runs are merged into one. This keeps
# both a table's part count and its write amplification logarithmic in the number of runs.
PARTS_PER_FOLD = 16

CLIENT_BUCKETS_CONF = "spark.metersift.ledgerBuckets"
DEFAULT_CLIENT_BUCKETS = 8


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions a table by ``column`` into ``count`` buckets (default: the ``CLIENT_BUCKETS_CONF`` setting)."""

    column: str
    count: int | None = None

    @property
    def number(self) -> str:
        """SQL expression for a row's bucket ID."""
        return f"int(pmod(xxhash64({quote(self.column)}), {self.count}))"


BY_CLIENT = BucketSpec("client_id")
# Use enough buckets that each batch effectively gets its own.
BY_BATCH = BucketSpec("batch_id", 2**31 - 1)


class Ledger:
    """A single run's transactional view of a job's tables and progress.

    A run writes only changed rows, always to a new directory, and then commits a manifest listing the
    directories of every table. Readers use the latest commit, so they never see data from an interrupted
    run, and the next run resumes from the last committed state. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._commits, manifest = read_latest_version(spark, f"{root}/commits")
        self._tables: dict[str, dict] = manifest["tables"] if manifest else {}
        self.progress: dict[str, Any] = manifest["progress"] if manifest else {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, among: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to those matching the keys in ``among``."""
        metadata = self._entry(table)
        df = self._scan(table, metadata["parts"], near=among)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return _get_latest_rows(df, metadata["keys"], len(metadata["parts"]))

    def read_buckets(self, table: str, near: DataFrame) -> DataFrame:
        """Return all current rows from the buckets that the rows of ``near`` hash to."""
        metadata = self._entry(table)
        return _get_latest_rows(
            self._scan(table, metadata["parts"], near),
            metadata["keys"],
            len(metadata["parts"]),
        )

    def append(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        return self.upsert(table, df, [], buckets)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Insert or replace rows by key and return them as read back from storage.

        Call at most once per table per commit. Tables that are read by key should specify ``buckets``.
        Bucketing is fixed on the first write.
        """
        if table not in self._tables:
            default_count = int(
                self._spark.conf.get(CLIENT_BUCKETS_CONF, str(DEFAULT_CLIENT_BUCKETS))
            )
            bucket_config = buckets and asdict(
                BucketSpec(buckets.column, buckets.count or default_count)
            )
            schema = df.schema.jsonValue()
            self._tables[table] = {
                "keys": list(keys),
                "buckets": bucket_config,
                "schema": schema,
                "parts": [],
            }
        parts = self._tables[table]["parts"]
        parts.append(self._write(table, df, runs=1))
        stored_df = _get_latest_rows(self._scan(table, parts[-1:]), keys, 1)
        while (
            len(parts) >= PARTS_PER_FOLD
            and parts[-PARTS_PER_FOLD]["runs"] == parts[-1]["runs"]
        ):
            compacted_df = _get_latest_rows(
                self._scan(table, parts[-PARTS_PER_FOLD:]), keys, PARTS_PER_FOLD
            )
            parts[-PARTS_PER_FOLD:] = [
                self._write(
                    table, compacted_df, runs=PARTS_PER_FOLD * parts[-1]["runs"]
                )
            ]
        return stored_df

    def commit(self, **progress: Any) -> None:
        """Atomically publish this run's changes together with the updated job progress."""
        self.progress = {**self.progress, **progress}
        manifest = {"progress": self.progress, "tables": self._tables}
        publish_version(
            self._spark, f"{self._root}/commits", self._commits + 1, manifest
        )
        self._commits += 1

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise FileNotFoundError(
                f"No run has stored a table {table!r} in {self._root}"
            )
        return self._tables[table]

    def _buckets(self, table: str) -> BucketSpec | None:
        bucket_config = self._tables[table].get("buckets")
        return bucket_config and BucketSpec(**bucket_config)

    def _write(self, table: str, df: DataFrame, runs: int) -> dict:
        version = self._commits + 1
        part_name = f"{version:08d}-{uuid.uuid4().hex}"
        df = df.selectExpr("*", f"{version}L AS _commit")
        if buckets := self._buckets(table):
            # Rebalancing coalesces small buckets and splits large ones. Sorting enables data skipping within files.
            rebalanced_df = df.selectExpr("*", f"{buckets.number} AS _bucket").hint(
                "rebalance", "_bucket"
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                "_bucket", *map(quote, self._tables[table]["keys"])
            )
            part_name = f"_part={part_name}"
            writer = sorted_df.write.partitionBy("_bucket")
        else:
            writer = df.write
        writer.parquet(f"{self._root}/{table}/{part_name}")
        return {"folder": f"{table}/{part_name}", "runs": runs}

    def _scan(
        self, table: str, parts: Sequence[dict], near: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"]).add(
            "_commit", "long"
        )
        paths = [f"{self._root}/{part['folder']}" for part in parts]
        buckets = self._buckets(table)
        if buckets is None:
            return self._spark.read.schema(schema).parquet(*paths)
        reader = self._spark.read.schema(
            schema.add("_part", "string").add("_bucket", "integer")
        )
        df = reader.option("basePath", f"{self._root}/{table}").parquet(*paths)
        if near is not None:
            bucket_rows = collect_small(
                near.selectExpr(buckets.number).distinct(), "buckets"
            )
            df = df.filter(
                F.col("_bucket").isin([bucket_id for (bucket_id,) in bucket_rows])
            )
        return df.drop("_part", "_bucket")


def _get_latest_rows(df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Deduplicate rows across parts, keeping the latest version of each key."""
    if keys and parts > 1:
        row_number_expr = f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY _commit DESC)"
        df = df.selectExpr("*", f"{row_number_expr} AS _age").filter("_age = 1")
    return df.drop("_commit", "_age")
