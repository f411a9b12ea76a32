"""Churn prediction from the monthly RFM snapshot, with Spark MLlib.

A buyer at month-end t is labelled churned when they buy nothing in the
following `horizon_months` months (the snapshot's order count does not
grow), which is the business rule of more than 90 days without a purchase
seen three month-ends later. Features are the snapshot's recency,
frequency and value, the buyer's tenure and the first-touch traffic class.
A logistic regression is trained on the earlier labelled month-ends and
checked on the last `holdout_months` labelled ones; the model then scores
every buyer at the latest month-end.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

NUMERIC = ("days_since_purchase", "orders", "revenue", "profit", "tenure_days")


def churn_examples(history: DataFrame, dim_customer: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Buyers per month-end with features and, where the future is known,
    the churn label."""
    later = history.select("customer_id", F.last_day(F.add_months("month_end", -horizon_months)).alias("month_end"),
                           F.col("orders").alias("_orders_later"))
    rows = history.where(F.col("orders") > 0).join(later, ["customer_id", "month_end"], "left").join(
        dim_customer.select("customer_id", "signup_date", "traffic"), "customer_id", "left")
    return rows.select(
        "customer_id", "month_end",
        F.col("days_since_purchase").cast("double").alias("days_since_purchase"),
        F.col("orders").cast("double").alias("orders"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("profit"),
        F.datediff("month_end", "signup_date").cast("double").alias("tenure_days"),
        F.coalesce(F.col("traffic"), F.lit("Other")).alias("traffic"),
        F.when(F.col("_orders_later").isNotNull(),
               (F.col("_orders_later") <= F.col("orders")).cast("double")).alias("label"))


# The traffic classes are a fixed set, so they are encoded as indicator
# columns directly instead of fitting an indexer.
TRAFFIC_CLASSES = ("Paid", "Organic", "Email", "Direct")


def _with_indicators(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_is_{c.lower()}": (F.col("traffic") == c).cast("double") for c in TRAFFIC_CLASSES})


def _pipeline() -> Pipeline:
    indicators = [f"_is_{c.lower()}" for c in TRAFFIC_CLASSES]
    # Logistic regression standardises its features itself.
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*NUMERIC, *indicators], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def fit_churn_model(examples: DataFrame, holdout_months: int = 3, horizon_months: int = 3):
    """Train on all but the last `holdout_months` labelled month-ends and
    return (model, held-out AUC, held-out accuracy, held-out churn rate). The
    `horizon_months` before those are left out too, since their labels look into
    the held-out months."""
    labelled = _with_indicators(examples.where(F.col("label").isNotNull()).fillna(0.0, subset=list(NUMERIC)))
    cutoff = labelled.select(F.max("month_end")).first()[0]
    split = F.last_day(F.add_months(F.lit(cutoff), -holdout_months))
    train = labelled.where(F.col("month_end") <= F.last_day(F.add_months(split, -horizon_months)))
    test = labelled.where(F.col("month_end") > split)
    model = _pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("rate")).first()
    return model, auc, stats["acc"], stats["rate"]


def churn_prediction(history: DataFrame, dim_customer: DataFrame, horizon_months: int = 3,
                     holdout_months: int = 3) -> DataFrame:
    """Churn probability of every buyer at the latest month-end, with the
    model's held-out quality on each row for the reader."""
    # Training makes several passes; fix the examples once instead of
    # recomputing the snapshot for each.
    examples = materialize(churn_examples(history, dim_customer, horizon_months))
    model, auc, acc, rate = fit_churn_model(examples, holdout_months, horizon_months)
    latest = examples.agg(F.max("month_end")).first()[0]
    current = _with_indicators(examples.where(F.col("month_end") == F.lit(latest)).fillna(0.0, subset=list(NUMERIC)))
    scored = model.transform(current)
    return scored.select(
        "customer_id", "month_end", F.col("days_since_purchase").cast("int").alias("days_since_purchase"),
        F.col("orders").cast("bigint").alias("orders"),
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        F.lit(auc).alias("holdout_auc"), F.lit(acc).alias("holdout_accuracy"),
        F.lit(rate).alias("holdout_churn_rate"))
