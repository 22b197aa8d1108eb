"""Run streaming jobs with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metersift.runtime import configured
from metersift.sources.ledger import Ledger

RESULT = "result"
CHECKPOINT = "checkpoint"

# Without a watermark to evict it, state outgrows the heap. RocksDB keeps it on disk and checkpoints only changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches to the output tables.

    Attributes:
        changes: The stream of new or updated rows.
        store: Writes one micro-batch of ``changes`` to a ledger, whose ``RESULT`` table is the job's output.
        mode: The output mode of ``changes``.
    """

    changes: DataFrame
    store: Callable[[Ledger, DataFrame], object]
    mode: str

    @classmethod
    def appending(cls, stream_df: DataFrame) -> "StreamJob":
        """Create a job that appends each row of a stream to its result table."""
        return cls(
            stream_df,
            lambda ledger, batch_df: ledger.append(RESULT, batch_df),
            "append",
        )

    @classmethod
    def upserting(cls, aggregated_df: DataFrame, keys: Sequence[str]) -> "StreamJob":
        """Create a job that upserts a streaming aggregation into its result table."""
        return cls(
            aggregated_df,
            lambda ledger, batch_df: ledger.upsert(RESULT, batch_df, keys),
            "update",
        )

    def start(
        self,
        output_dir: str,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume at ``output_dir``, at an interval such as ``"1 minute"`` or once over all available data.

        After a restart, Spark may replay the last micro-batch. The ledger commits the batch id with its rows,
        so the batch is written exactly once whether the query stopped before or after that commit.

        ``partitions`` fixes the state partition count for the job's lifetime and defaults to the session's
        shuffle partitions. State is stored in RocksDB unless the session configures another provider.
        """

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            ledger = Ledger(batch_df.sparkSession, f"{output_dir}/tables")
            last_committed_id = ledger.progress.get("instalment", -1)
            if batch_id > last_committed_id:
                self.store(ledger, batch_df)
                ledger.commit(instalment=batch_id)
            elif batch_id == last_committed_id:
                # Streaming state is committed only if the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The tables at {output_dir} are ahead of the stream's checkpoint"
                )

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes.writeStream.outputMode(self.mode)
            .foreachBatch(write_batch_once)
            .trigger(**trigger)
        )
        spark = self.changes.sparkSession
        settings = {
            name: value
            for name, value in _ROCKSDB_STATE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        # A streaming query copies the session's settings when it starts.
        with configured(
            spark,
            settings
            | ({"spark.sql.shuffle.partitions": partitions} if partitions else {}),
        ):
            return writer.option(
                "checkpointLocation", f"{output_dir}/{CHECKPOINT}"
            ).start()

    def catch_up(self, output_dir: str, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(output_dir, partitions=partitions).awaitTermination()
        return read_result(self.changes.sparkSession, output_dir)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the result table at ``output_dir`` as of the last committed micro-batch. Safe while the job is running."""
    return Ledger(spark, f"{output_dir}/tables").read(RESULT)
