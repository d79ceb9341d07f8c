"""How likely each shop customer is to order again in the coming quarter.

The same questions are asked at several earlier dates, where the answer is known
by now: how many orders a customer had placed, how many lately, how long ago the
last and the first one were, and whether another followed within three months.
A logistic regression learns from these answers and scores every customer at the
cut-off.  Nothing dated at or after the cut-off is used for either.

Customers with about the same past are counted together before the model sees
them, so it is fitted on a few thousand weighted rows whatever the number of
customers, in one fixed order: the same input gives the same scores.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.shop import read_clean_shop
from tillroll.session import checkpoint_root, new_output_dir
from tillroll.sources.files import sink_parquet

CUTOFF = "2026-04-01 00:00:00"
MONTHS = 3
EARLIER_QUARTERS = 6
FEATURES = ["all_orders", "year_orders", "quarter_orders", "since_last", "since_first"]
STEPS_PER_UNIT = 4


def customer_pasts(orders: DataFrame, dates: list[Column]) -> DataFrame:
    """Per customer and date with an order before it: ``orders_before``, the features, and whether one followed."""
    at, when = F.col("as_of"), F.col("order_ts")
    days = lambda a, b: F.datediff(F.to_date(b), F.to_date(a))
    before = when < at
    log = lambda c: F.log1p(c.cast("double"))
    lately = lambda n: F.count_if(before & (when >= at - F.expr(f"interval {n} days")))
    return (
        orders.select("customer_id", "order_ts", F.explode(F.array(*dates)).alias("as_of"))
        .where(when < F.add_months(at, MONTHS).cast("timestamp_ntz"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(before).alias("orders_before"),
            log(F.count_if(before)).alias("all_orders"),
            log(lately(365)).alias("year_orders"),
            log(lately(91)).alias("quarter_orders"),
            log(days(F.max(F.when(before, when)), at)).alias("since_last"),
            log(days(F.min(when), at)).alias("since_first"),
            F.max((~before).cast("double")).alias("followed"),
        )
        .where("orders_before > 0")
    )


def fit_reorder_model(pasts: DataFrame):
    """A logistic regression on customers counted by like past and outcome."""
    like = [(F.round(F.col(c) * STEPS_PER_UNIT) / STEPS_PER_UNIT).alias(c) for c in FEATURES]
    counted = pasts.groupBy(*like, "followed").agg(F.count(F.lit(1)).cast("double").alias("customers"))
    # Half a customer of each outcome, so that there are always two to tell apart.
    assumed = pasts.sparkSession.createDataFrame(
        [(*[0.0] * len(FEATURES), outcome, 0.5) for outcome in (0.0, 1.0)], counted.schema
    )
    rows = counted.unionByName(assumed).coalesce(1).sortWithinPartitions(*FEATURES, "followed")
    model = LogisticRegression(featuresCol="past", labelCol="followed", weightCol="customers", regParam=1e-4)
    return model.fit(VectorAssembler(inputCols=FEATURES, outputCol="past").transform(rows))


def ranking_measure(scored: DataFrame, score: str, outcome: str) -> float:
    """The share of pairs with different outcomes in which the positive one scores higher; ties count half."""
    rows = scored.select(F.col(score).cast("double").alias("score"), F.col(outcome).cast("double").alias("outcome"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="outcome", numBins=0).evaluate(rows)


def repeat_order_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Every customer with an order before ``cutoff``, scored by the chance of another within three months.

    ``ordered_again`` tells what happened and only judges the scores: the measure
    of the scores, and of ``orders_before`` for comparison, is written to
    ``measures`` under ``out_dir``.
    """
    checkpoint_root(spark)
    out = out_dir or new_output_dir(spark, "repeat-orders")
    now = F.lit(cutoff).cast("timestamp_ntz")
    orders = read_clean_shop(spark, data_dir).orders.select("customer_id", "order_ts").checkpoint()
    known = orders.where(F.col("order_ts") < now)
    earlier = [F.add_months(now, -MONTHS * i).cast("timestamp_ntz") for i in range(1, EARLIER_QUARTERS + 1)]
    model = fit_reorder_model(customer_pasts(known, earlier))

    pasts = VectorAssembler(inputCols=FEATURES, outputCol="past").transform(customer_pasts(known, [now]))
    scores = model.transform(pasts).select("customer_id", "orders_before", vector_to_array("probability")[1].alias("score"))
    again = orders.where(F.col("order_ts") >= now).select("customer_id").distinct().withColumn("_again", F.lit(True))
    scored = scores.join(again, "customer_id", "left").select(
        "customer_id", "orders_before", F.coalesce("_again", F.lit(False)).alias("ordered_again"), "score"
    ).checkpoint()
    measures = [(c, ranking_measure(scored, c, "ordered_again")) for c in ("score", "orders_before")]
    sink_parquet(spark.createDataFrame(measures, "ranked_by string, measure double"), f"{out}/measures")
    return scored
