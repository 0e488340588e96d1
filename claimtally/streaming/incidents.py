"""Stream the error log and sessionize each job's errors into incidents."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.times import timestamp_ntz_lit, month_of
from claimtally.operators.skew import join_lookup
from claimtally.sources.schemas import (
    BIGINT,
    DATE,
    ERROR_LOG,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)
from claimtally.sources.scratch import materialize
from claimtally.sources.state import Transaction
from claimtally.streaming.runner import RUN_ONCE, Stream, StreamOptions

# An incident ends when the gap between errors exceeds this duration.
SESSION_GAP = timedelta(minutes=30)

ERROR_INCIDENTS = Table(
    "error_incidents",
    (
        Field("error_procedure", STRING),
        Field("start_ts", TIMESTAMP),
        Field("end_ts", TIMESTAMP),
        Field("n_errors", BIGINT),
        Field("n_promises", BIGINT),
        Field("end_month", DATE),
    ),
    key=("error_procedure", "start_ts"),
    partition_by="end_month",
    is_ledger=True,
)

# Error counts per job, promise and time slot. A slot is a tumbling window of length SESSION_GAP, so
# all of a job's errors in one slot belong to the same incident.
ERROR_SLOTS = Table(
    "error_slots",
    (
        Field("error_procedure", STRING),
        Field("slot", BIGINT),
        Field("ptp_id", BIGINT),
        Field("n_errors", BIGINT),
    ),
    is_ledger=True,
    lookup="slot",
)


def stream_error_incidents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    options: StreamOptions = RUN_ONCE,
) -> DataFrame:
    """Maintain a table of incidents: sessions of one job's errors with gaps of at most 30 minutes.

    Consumes both the input feed and the errors that jobs log in the state directory. A late error can
    extend an incident or merge two. Counts are recomputed only for affected incidents, and only the
    monthly partitions from the earliest affected month onward are read and rewritten.
    """
    stream = Stream(spark, "stream_error_incidents", data_dir, state_dir, options)
    stream.follow_log(ERROR_LOG, _update_incidents)
    return stream.state.read(ERROR_INCIDENTS).drop("end_month")


def _update_incidents(update: Transaction, errors: DataFrame) -> None:
    min_error_ts = errors.agg(F.min("error_ts")).first()[0]
    if min_error_ts is None:
        return
    errors = errors.withColumn("slot", _time_slot("error_ts"))
    counts_df = errors.groupBy("error_procedure", "slot", "ptp_id").agg(
        F.count("*").alias("n_errors")
    )
    update.append(ERROR_SLOTS, counts_df)

    first_month = (min_error_ts - SESSION_GAP).date().replace(day=1)
    recent_df = update.read(ERROR_INCIDENTS).filter(F.col("end_month") >= first_month)
    new_intervals_df = errors.groupBy("error_procedure", "slot").agg(
        F.min("error_ts").alias("start_ts"), F.max("error_ts").alias("end_ts")
    )
    incidents_df = materialize(
        _merge_intervals(
            recent_df.unionByName(
                new_intervals_df.drop("slot"), allowMissingColumns=True
            )
        )
    )
    affected_df = incidents_df.filter("has_news")
    first_slot = affected_df.agg(F.min(_time_slot("start_ts"))).first()[0]
    slots_df = update.read(ERROR_SLOTS).filter(F.col("slot") >= first_slot)
    incidents_df = (
        incidents_df.filter("NOT has_news")
        .drop("has_news")
        .unionByName(_recompute_incident_counts(affected_df, slots_df))
    )
    output_df = incidents_df.withColumn("end_month", month_of("end_ts"))
    update.replace_dates(ERROR_INCIDENTS, output_df, first_month, None)


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each job's existing incidents and new intervals. The window has at most two rows per slot."""
    window = Window.partitionBy("error_procedure").orderBy("start_ts")
    session_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(SESSION_GAP)
    return (
        intervals_df.withColumn("follows_gap", F.col("start_ts") > session_end)
        .withColumn("incident", F.count_if("follows_gap").over(window))
        .groupBy("error_procedure", "incident")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.max("n_errors").alias("n_errors"),
            F.max("n_promises").alias("n_promises"),
            F.bool_or(F.isnull("n_errors")).alias("has_news"),
        )
        .drop("incident")
    )


def _recompute_incident_counts(
    incidents_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    # A struct key makes the join null-safe, so rows with a null error_procedure still match.
    join_key = F.struct("error_procedure", "slot").alias("place")
    exploded_df = incidents_df.withColumn(
        "slot", F.explode(F.sequence(_time_slot("start_ts"), _time_slot("end_ts")))
    )
    return (
        join_lookup(
            slots_df.select("*", join_key),
            exploded_df.select(join_key, "start_ts", "end_ts"),
            "place",
            spread_by="ptp_id",
        )
        .groupBy("error_procedure", "start_ts", "end_ts")
        .agg(
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("ptp_id").alias("n_promises"),
        )
    )


def _time_slot(ts_column: str) -> Column:
    seconds = (F.col(ts_column) - timestamp_ntz_lit(datetime.min)).cast("long")
    return F.floor(seconds / int(SESSION_GAP.total_seconds()))
