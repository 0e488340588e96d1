"""Segmentation of paying matters, used to prioritize collection effort."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.times import calendar_days, timestamp_ntz_lit
from claimtally.policy import DEFAULT_RUN_TS
from claimtally.sources.schemas import PAYMENTS
from claimtally.sources.scratch import materialize
from claimtally.sources.state import open_tables


def matter_segments(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    n_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster paying matters with k-means on payment recency, frequency and mean amount (RFM).

    Count and amount are log-transformed, and all three features are standardized. Segments are
    numbered from 0 in descending order of payment frequency.
    """
    matters = materialize(
        open_tables(spark, data_dir)
        .read(PAYMENTS)
        .filter(
            F.col("matter_id").isNotNull()
            & F.col("payment_ts").isNotNull()
            & (F.col("amount") > 0)
        )
        .groupBy("matter_id")
        .agg(
            F.count("*").alias("n_payments"),
            (F.sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
            calendar_days(F.max("payment_ts"), timestamp_ntz_lit(run_ts)).alias(
                "days_since_last"
            ),
        )
    )
    if matters.isEmpty():
        return matters.withColumn("segment", F.lit(0))

    log_features = matters.withColumns(
        {"log_count": F.log("n_payments"), "log_amount": F.log("mean_amount")}
    )
    assembler = VectorAssembler(
        inputCols=["log_count", "log_amount", "days_since_last"], outputCol="raw"
    )
    assembled = assembler.transform(log_features)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    # The block solver fails if there are fewer distinct matters than segments.
    model = KMeans(k=n_segments, seed=seed, maxIter=20, tol=0.01, solver="row").fit(
        scaled
    )

    frequencies = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_frequency = sorted(
        range(len(frequencies)), key=frequencies.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(clusters_by_frequency), F.col("prediction")) - 1
    return model.transform(scaled).select(
        *matters.columns, segment.cast("int").alias("segment")
    )
