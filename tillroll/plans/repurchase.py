"""Each buyer's chance of ordering again soon, from a model of how buyers behaved before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_completed

CUT = dt.date(2026, 5, 3)
DAYS = 90
FEATURES = ("recency", "tenure", "orders", "lately", "this_year", "overdue")


def buyer_history(orders: DataFrame, cut: dt.date, days: int = DAYS) -> DataFrame:
    """One row per buyer up to `cut`: customer_id, FEATURES, and `again`, 1 if they ordered in the `days` after it.

    Counts completed orders; repeated rows of an order are copies and count once.
    """
    end = cut + dt.timedelta(days)
    bought = (
        orders.where(is_completed() & (F.col("order_date") <= end) & F.col("customer_id").isNotNull())
        .groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("order_date").alias("order_date"))
    )
    known = F.col("order_date") <= cut
    since = F.datediff(F.lit(cut), "order_date")
    buyers = bought.groupBy("customer_id").agg(
        F.min(F.when(known, since)).alias("_last"),
        F.max(F.when(known, since)).alias("_first"),
        F.count_if(known).alias("_n"),
        F.count_if(known & (since < days)).alias("_lately"),
        F.count_if(known & (since < 365)).alias("_year"),
        F.max((~known).cast("double")).alias("again"),
    )
    # Logarithms, since the first orders and days tell more than further ones.
    values = {
        "recency": F.log1p("_last"), "tenure": F.log1p("_first"), "orders": F.log1p("_n"),
        "lately": F.log1p("_lately"), "this_year": F.log1p("_year"),
        "overdue": F.log1p(F.col("_last") * F.col("_n") / (F.col("_first") + 1)),
    }
    return buyers.where("_n > 0").select("customer_id", *(v.cast("double").alias(k) for k, v in values.items()), "again")


def repurchase_scores(orders: DataFrame, cut: dt.date = CUT, days: int = DAYS) -> DataFrame:
    """(customer_id, score): the probability that a buyer orders again within `days` after `cut`.

    A logistic regression learns from the `days` before `cut` who came back; orders
    after `cut` are not read. Where all or none did, everybody gets that share.
    Needs a checkpoint folder.
    """
    past = orders.where(F.col("order_date") <= cut)
    learned = buyer_history(past, cut - dt.timedelta(days), days).checkpoint()
    now = buyer_history(past, cut, days)
    share = learned.agg(F.avg("again")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(share or 0.0).alias("score"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=0.001).fit(vector.transform(learned))
    return model.transform(vector.transform(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("score")
    )


def repurchase_quality(orders: DataFrame, cut: dt.date = CUT, days: int = DAYS) -> DataFrame:
    """How good the scores were, once the `days` after `cut` are over: one row.

    `ranked_right` is the share of pairs of a buyer who came back and one who didn't in
    which the first scores higher (equal scores count half). `mean_score` should be
    near `came_back`, the share of buyers who did.
    """
    truth = buyer_history(orders, cut, days).select("customer_id", "again")
    scored = repurchase_scores(orders, cut, days).join(truth, "customer_id").checkpoint()
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="again", numBins=0).evaluate(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("buyers"), F.lit(area).alias("ranked_right"),
        F.avg("score").alias("mean_score"), F.avg("again").alias("came_back"),
    )
