"""A classifier for whether a promise will be kept, so that agents can follow up on at-risk promises."""

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.times import calendar_days, timestamp_ntz_lit
from claimtally.jobs.runs import job_run
from claimtally.models.track_record import with_matter_history_features
from claimtally.plans.inputs import read_methods, read_timeline
from claimtally.policy import DEFAULT_RUN_TS, STANDARD_OWNERSHIP
from claimtally.sources.scratch import materialize
from claimtally.sources.state import Snapshot, StateFolder

DEFAULT_TRAINING_CUTOFF = datetime(2024, 9, 1)

MODEL_FOLDER_KEY = "promise_kept_model.folder"


def promise_kept_model(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    learn_before: datetime = DEFAULT_TRAINING_CUTOFF,
    reuse_model: bool = False,
) -> DataFrame:
    """Train on the promises before `learn_before`, save the model, and score later promises with it.

    Scoring starts 30 days after the cutoff, once all training labels are known. `was_kept` is the actual
    outcome of an expired promise. If `reuse_model` is set and a saved model exists, training is skipped.
    """
    state = StateFolder(spark, state_dir, data_dir)
    with job_run(state, "promise_kept_model", run_ts) as update:
        examples = materialize(_build_examples(update))
        if not (reuse_model and update.mark(MODEL_FOLDER_KEY)):
            model_dir = f"models/promise_kept-{uuid.uuid4().hex}"
            _fit(
                examples.filter(F.col("ptp_ts") < timestamp_ntz_lit(learn_before))
            ).save(f"{state.path}/{model_dir}")
            update.set_mark(MODEL_FOLDER_KEY, model_dir)

    model = PipelineModel.load(f"{state.path}/{update.mark(MODEL_FOLDER_KEY)}")
    scoring_start_ts = timestamp_ntz_lit(learn_before + STANDARD_OWNERSHIP.window)
    return model.transform(examples.filter(F.col("ptp_ts") >= scoring_start_ts)).select(
        "ptp_id",
        vector_to_array("probability")[1].alias("kept_probability"),
        F.when(
            F.col("expires_ts") < timestamp_ntz_lit(run_ts), F.col("label") == 1
        ).alias("was_kept"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, using rates and ratios because raw counts grow with history length.

    Booleans and strings are treated as categorical, and nulls are omitted from the feature vector.
    """

    def safe_log1p(name: str) -> Column:
        return F.when(F.col(name) >= 0, F.log1p(name))

    history_months = calendar_days("known_since", "ptp_ts") / 30
    days_since_payment = calendar_days("last_paid_ts", "ptp_ts")
    payments_per_promise = (F.col("n_earlier_payments") + 1) / (
        F.col("n_earlier_promises") + 1
    )
    return {
        "category": F.coalesce(F.col("category_id").cast("string"), F.lit("unknown")),
        "settles": F.col("is_settlement"),
        "names_amount": F.col("amount_needed").isNotNull(),
        "log_needed": safe_log1p("amount_needed"),
        "last_would_do": F.col("last_paid") >= F.col("amount_needed"),
        "largest_would_do": F.col("largest_paid") >= F.col("amount_needed"),
        "fortnights_silent": F.least(F.floor(days_since_payment / 14), F.lit(8)).cast(
            "string"
        ),
        "log_payments_per_month": F.log1p(
            F.col("n_earlier_payments") / (history_months + 1)
        ),
        "log_promises_per_month": F.log1p(
            F.col("n_earlier_promises") / (history_months + 1)
        ),
        "log_paid_per_promise": F.log(payments_per_promise),
    }


def _build_examples(tables: Snapshot) -> DataFrame:
    timeline = read_timeline(tables)
    promises = timeline.terms("payment_method", "is_settlement")
    promise_features = with_matter_history_features(
        timeline, read_methods(tables).with_preferred_category(promises)
    )
    fulfillments = timeline.keeping_payments(timeline.terms(allow_copies=True)).select(
        "ptp_id", "kept_ts"
    )
    return promise_features.join(fulfillments, "ptp_id", "left").select(
        "ptp_id",
        "ptp_ts",
        "expires_ts",
        F.col("kept_ts").isNotNull().cast("double").alias("label"),
        *(expr.alias(name) for name, expr in _feature_columns().items()),
    )


def _fit(examples: DataFrame) -> PipelineModel:
    # Add one featureless example per class, so the model predicts 0.5 when the training set is empty.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(_feature_columns()), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )
