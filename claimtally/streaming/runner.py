"""Streaming query runner that applies each micro-batch to the state directory exactly once."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.jobs.runs import failures_logged, job_run
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources import files
from claimtally.sources.parquet import stream_table, table_path
from claimtally.sources.schemas import Table
from claimtally.sources.scratch import scratch_table
from claimtally.sources.state import StateFolder, Transaction
from claimtally.steps import step
from claimtally.tuning import unless_configured

_QUERY_ID = "sql.streaming.queryId"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CheckpointMismatch(RuntimeError):
    """The state folder was built from other saved progress, so rows would be lost or counted twice."""


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Attributes:
        feed_dir: directory of the streaming source tables. Defaults to the input directory.
        progress_dir: checkpoint location. Defaults to a path inside the state directory.
        every: processing-time trigger interval, such as "1 minute". By default the stream
            processes all available data and stops.
        max_files_per_trigger: maximum number of files per micro-batch.
        run_ts: as-of timestamp for every micro-batch. None uses the wall clock.
    """

    feed_dir: str | None = None
    progress_dir: str | None = None
    every: str | None = None
    max_files_per_trigger: int | None = None
    run_ts: datetime | None = DEFAULT_RUN_TS

    def now(self) -> datetime:
        return self.run_ts or datetime.now()


RUN_ONCE = StreamOptions()


class Stream:
    """A named streaming query that reads from the feed directory and writes to the state directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        state_dir: str | None,
        options: StreamOptions,
    ):
        self.name = name
        self.state = StateFolder(spark, state_dir, data_dir)
        self._feed_dir = options.feed_dir or data_dir
        self._options = options

    def feed(self, table: Table) -> DataFrame:
        path = table_path(self._feed_dir, table)
        return stream_table(
            self.state.spark, table, path, self._options.max_files_per_trigger
        )

    def follow_log(
        self, table: Table, process_batch: Callable[[Transaction, DataFrame], None]
    ) -> None:
        """Process each row of a sequence-numbered log once, whether read from the feed or appended by a job."""

        def process_log_batch(
            txn: Transaction, feed_df: DataFrame, _: datetime
        ) -> None:
            (key,), offset_key = table.key, f"{self.name}.{table.name}"
            appended_df = self.news(txn, table)
            if txn.mark(offset_key):
                appended_df = appended_df.filter(F.col(key) > int(txn.mark(offset_key)))
            if (max_id := appended_df.agg(F.max(key)).first()[0]) is not None:
                txn.set_mark(offset_key, str(max_id))
            process_batch(txn, feed_df.unionByName(appended_df))

        if files.exists(self.state.spark, table_path(self._feed_dir, table)):
            feed_df = self.feed(table)
        else:
            empty_feed_dir = f"{self.state.path}/progress/no_feed"
            files.make_folder(self.state.spark, empty_feed_dir)
            feed_df = stream_table(self.state.spark, table, empty_feed_dir)
        self.run(feed_df, process_log_batch, watching=[table])

    def news(self, txn: Transaction, table: Table) -> DataFrame:
        """Return the rows committed to a watched table since the last micro-batch. May include older rows."""
        return txn.written_after(table, self._version_seen(txn))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame, datetime], None],
        keep_failed_promises: bool = False,
        watching: Sequence[Table] = (),
    ) -> None:
        """Call `process_batch` on each micro-batch's new or updated rows, blocking until the query terminates.

        The batch ID is committed with the batch's writes, so a batch replayed after a restart is skipped.
        A failed batch is logged and stops the stream, which resumes from that batch on restart.
        A job's commit to a table in `watching` also triggers a micro-batch, even with no new feed rows.
        """

        def on_batch(micro_batch: DataFrame, batch_id: int) -> None:
            run_ts = self._options.now()
            if watching:
                micro_batch = micro_batch.filter("is_delivered").drop("is_delivered")
            with ExitStack() as stack:
                with failures_logged(self.state, self.name, run_ts), step("read feed"):
                    batch = stack.enter_context(
                        scratch_table(self.state.spark, micro_batch)
                    )
                promises = batch if keep_failed_promises else None
                with job_run(self.state, self.name, run_ts, promises) as txn:
                    last_version = self._version_seen(txn)
                    has_changes = any(
                        txn.changed_after(table, last_version) for table in watching
                    )
                    if (has_changes or not batch.isEmpty()) and self._advance(
                        txn, batch_id
                    ):
                        process_batch(txn, batch, run_ts)
                        txn.set_mark(f"{self.name}.version", str(txn.version))

        if watching:
            feed_df = stream_df.withColumn("is_delivered", F.lit(True))
            stream_df = feed_df.unionByName(
                self.state.commits(), allowMissingColumns=True
            )
        trigger_interval = self._options.every
        checkpoint_dir = (
            self._options.progress_dir or f"{self.state.path}/progress/{self.name}"
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # Aggregation state is unbounded without a watermark, so keep it on disk in RocksDB.
        with unless_configured(self.state.spark, _STATE_STORE, _ROCKSDB):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _version_seen(self, txn: Transaction) -> int:
        return int(txn.mark(f"{self.name}.version") or 0)

    def _advance(self, txn: Transaction, batch_id: int) -> bool:
        """Mark the micro-batch as applied. Return False if it was already applied."""
        query_id = txn.spark.sparkContext.getLocalProperty(_QUERY_ID)
        if txn.mark(f"{self.name}.query_id") not in (None, query_id):
            raise CheckpointMismatch(
                f"{self.name} built {self.state.path} from other saved progress"
            )
        if int(txn.mark(f"{self.name}.batch_id") or -1) >= batch_id:
            return False
        txn.set_mark(f"{self.name}.query_id", query_id)
        txn.set_mark(f"{self.name}.batch_id", str(batch_id))
        return True
