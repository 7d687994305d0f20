"""Predict late orders with a logistic regression on customer state, weekday and amount.

All features are discrete, so the training sales are pre-aggregated into a bounded number of feature combinations, with
their counts as sample weights. This takes one pass over the history instead of one per iteration, and makes the fit
independent of how the history is partitioned.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.keyed import sort_key
from vendaval.plans.history import SALES_HISTORY
from vendaval.plans.lateness import is_late
from vendaval.session import materialize

_FEATURES = ["state", "weekday", "log_amount", "amount_unknown"]
_STATE_BUCKETS = 1024
_HASHED_FEATURES = 4096
_AMOUNT_STEPS_PER_LOG = 4
_TYPICAL_AMOUNT = 100
# L2 regularization strength, measured in sales. Keeps states with few sales close to the overall rate.
_PRIOR_SALES = 3.0


def labelled_sales(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per dated sale, with the features of its first version and whether any version ``was_late``."""
    sales = (
        SALES_HISTORY.keyed(history)
        .groupBy("sale_key")
        .agg(
            F.min_by(
                F.struct("id_cliente", "data_venda", "valor_venda"),
                sort_key(SALES_HISTORY.order),
            ).alias("first"),
            (F.count_if(is_late()) > 0).alias("was_late"),
        )
    )
    dated_sales = sales.select("sale_key", "first.*", "was_late").where(
        F.col("data_venda").isNotNull()
    )
    log_amount = F.log(F.col("valor_venda").cast("double") / _TYPICAL_AMOUNT)
    return dated_sales.join(customers, "id_cliente", "left").select(
        "sale_key",
        "data_venda",
        "was_late",
        F.pmod(F.hash(F.upper("estado")), F.lit(_STATE_BUCKETS)).alias("state"),
        F.dayofweek("data_venda").alias("weekday"),
        F.coalesce(
            F.rint(log_amount * _AMOUNT_STEPS_PER_LOG) / _AMOUNT_STEPS_PER_LOG,
            F.lit(0.0),
        ).alias("log_amount"),
        log_amount.isNull().cast("int").alias("amount_unknown"),
    )


def train(sales: DataFrame) -> PipelineModel:
    """Fit the model to the output of `labelled_sales`."""
    counts = sales.groupBy(
        *_FEATURES, F.col("was_late").cast("double").alias("label")
    ).count()
    # Add one pseudo-count per class so that the fit is defined when the history is empty or has only one class.
    pseudo_counts = sales.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0) for _ in _FEATURES), "id", F.lit(1)
    )
    # At most state buckets x weekdays x amount bins x classes rows. A single partition makes float sums deterministic.
    training = (
        counts.union(pseudo_counts)
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
        .persist()
    )
    try:
        total_weight = training.agg(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            inputCols=_FEATURES,
            categoricalCols=["state", "weekday"],
            numFeatures=_HASHED_FEATURES,
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_SALES / total_weight,
            standardization=False,
            maxIter=30,
            tol=1e-5,
        )
        return Pipeline(stages=[hasher, regression]).fit(training)
    finally:
        training.unpersist()


def score(sales: DataFrame, model_path: str) -> DataFrame:
    """Predict ``late_probability`` for `labelled_sales` with a saved model. ``was_late`` is not used as a feature."""
    scored = PipelineModel.load(model_path).transform(sales)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "sale_key", "data_venda", "was_late", probability.alias("late_probability")
    )


def train_and_score(
    customers: DataFrame, history: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on sales before ``split_date``, save the model to a new path, and score sales from that date onwards."""
    sales = materialize(labelled_sales(customers, history), "labelled-sales")
    train(sales.where(F.col("data_venda") < split_date)).save(model_path)
    return score(sales.where(F.col("data_venda") >= split_date), model_path)
