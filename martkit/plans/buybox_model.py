"""Which offer features predict winning the buy box?

A logistic regression (Spark MLlib, trained with distributed L-BFGS) over the corrected
per-offer feature rows, labelled by the offer's own winner flag. Re-delivered messages are
collapsed first so copies neither inflate the data nor leak between training and test rows.
Messages are assigned to training or test by a hash of their notification id (without one, of
their message id), so every offer of one message lands on the same side; all rows are used.

The output is a small report: one coefficient per standardised feature (comparable
magnitudes; positive raises the odds of winning), the intercept, and test metrics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans import offers as O
from martkit.session import release, store

FEATURES = [
    "is_featured", "is_fulfilled_by_amazon", "is_prime", "is_national_prime",
    "ships_domestically", "landed_price", "price_above_cheapest", "price_rank",
    "positive_feedback", "log_feedback_count", "max_shipping_hours",
]

REPORT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("value", T.DoubleType(), True),
])


def _flag(c: str):
    return F.coalesce(F.col(c), F.lit(False)).cast("double")


def offer_features(raw: DataFrame) -> DataFrame:
    """One labelled feature row per offer of each distinct delivery.

    Price features compare an offer with the other offers of the same message; that
    window holds one message's offers (at most a few dozen rows) because copies were
    collapsed before it."""
    rows = O.src_analysis(O.messages(O.dedupe_messages(raw)), corrected=True,
                          keep=("message_id",))
    rows = rows.where(F.col("isbuyboxwinner").isNotNull())
    landed = F.coalesce(F.col("listingprice"), F.lit(0.0)) + F.coalesce(F.col("shippingcost"), F.lit(0.0))
    rows = rows.withColumn("landed_price", landed)
    per_message = Window.partitionBy("message_id")
    ranked = per_message.orderBy("landed_price")
    return rows.select(
        "message_id", "notificationid",
        F.col("isbuyboxwinner").cast("double").alias("label"),
        _flag("isfeaturedmerchant").alias("is_featured"),
        _flag("isfulfilledbyamazon").alias("is_fulfilled_by_amazon"),
        _flag("isofferprime").alias("is_prime"),
        _flag("isoffernationalprime").alias("is_national_prime"),
        _flag("shipsdomestically").alias("ships_domestically"),
        "landed_price",
        (F.col("landed_price") - F.min("landed_price").over(per_message)).alias("price_above_cheapest"),
        F.percent_rank().over(ranked).alias("price_rank"),
        F.coalesce(F.col("sellerpositivefeedbackrating").cast("double"), F.lit(0.0)).alias("positive_feedback"),
        F.log1p(F.coalesce(F.col("sellerfeedbackcount").cast("double"), F.lit(0.0))).alias("log_feedback_count"),
        F.coalesce(F.col("maximumhours").cast("double"), F.lit(0.0)).alias("max_shipping_hours"),
    )


def split(features: DataFrame, test_share_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by notification: every offer of a message is on one side."""
    bucket = F.pmod(F.xxhash64(F.coalesce("notificationid", F.col("message_id").cast("string"))), F.lit(100))
    return (features.where(bucket >= test_share_percent),
            features.where(bucket < test_share_percent))


def buybox_winner_model(raw: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Train on the training messages, evaluate on the held-out ones, report coefficients,
    intercept, test AUC, test accuracy and the baseline accuracy of always predicting the
    majority class."""
    spark = raw.sparkSession
    # Stored, since scaling, training and each measure read them.
    features = store(offer_features(raw), "offer_features")
    train, test = split(features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg),
    ])
    model = pipeline.fit(train)
    lr = model.stages[-1]
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("win_share"), F.count(F.lit(1)).alias("rows")).first()
    train_rows = train.count()
    release(features)
    win_share = stats["win_share"] or 0.0
    report = [(name, "coefficient", float(w)) for name, w in zip(FEATURES, lr.coefficients)]
    report += [("intercept", "intercept", float(lr.intercept)),
               ("test_auc", "metric", float(auc)),
               ("test_accuracy", "metric", float(stats["accuracy"] or 0.0)),
               ("test_majority_accuracy", "metric", float(max(win_share, 1 - win_share))),
               ("train_rows", "metric", float(train_rows)),
               ("test_rows", "metric", float(stats["rows"]))]
    return spark.createDataFrame(report, REPORT_SCHEMA)
