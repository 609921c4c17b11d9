"""Learned views of account and event behaviour, on Spark ML.

* ``account_behavior_clusters`` builds one profile per account (share of
  activity per hour of day and per action, failure share, volumes), groups
  the profiles with k-means and marks accounts far from their cluster's
  centre.
* ``abnormal_event_model`` learns from the producers' own ``abnormal``
  flags which events look abnormal (logistic regression on time, action,
  producer and volume features) and scores the unflagged events.

Profiles are built with aggregations over known value lists (a pivot with
fixed values needs no extra pass), and both estimators train as
distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Actions profiled per account; anything else counts as "other_action".
PROFILE_ACTIONS = ["login", "logout", "authenticate", "add", "del", "update", "insert", "select", "delete",
                   "other", "export"]
HOURS = list(range(24))
CLUSTERS = 6
UNUSUAL_Z = 3.0
SEED = 7


def _events(unified: DataFrame) -> DataFrame:
    return unified.where((F.col("is_login") | F.col("is_auth") | F.col("is_access"))
                         & (F.col("user_id") != "") & F.col("event_ms").isNotNull())


def account_profiles(unified: DataFrame) -> DataFrame:
    """One row per account: activity shares per hour and action, failure share, volumes."""
    rows = _events(unified).withColumns({
        "__hour": F.hour(F.timestamp_millis("event_ms")),
        "__action": F.when(F.col("action").isin(PROFILE_ACTIONS), F.col("action")).otherwise(F.lit("other_action")),
    })
    totals = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg((F.col("result") == "fail").cast("double")).alias("fail_share"),
        F.sum(F.coalesce(F.col("rows_affected"), F.lit(0))).alias("rows_total"))
    hours = rows.groupBy("user_id").pivot("__hour", HOURS).count()
    actions = rows.groupBy("user_id").pivot("__action", PROFILE_ACTIONS + ["other_action"]).count()
    profile = totals.join(hours, "user_id").join(actions, "user_id")
    shares = {f"h{h}": F.coalesce(F.col(f"`{h}`"), F.lit(0)) / F.col("events") for h in HOURS}
    shares.update({f"a_{a}": F.coalesce(F.col(a), F.lit(0)) / F.col("events")
                   for a in PROFILE_ACTIONS + ["other_action"]})
    shares["log_events"] = F.log10(F.col("events"))
    shares["log_rows"] = F.log10(F.col("rows_total") + 1)
    shares["fail_share"] = F.coalesce(F.col("fail_share"), F.lit(0.0))
    return profile.select("user_id", "events", *[c.alias(n) for n, c in shares.items()])


def account_behavior_clusters(unified: DataFrame, k: int = CLUSTERS, z: float = UNUSUAL_Z) -> DataFrame:
    """Cluster of every account, its distance to the centre, and whether it is unusual.

    An account is unusual when its distance exceeds its cluster's mean
    distance by more than ``z`` standard deviations.
    """
    profiles = account_profiles(unified)
    features = [c for c in profiles.columns if c not in ("user_id", "events")]
    assembled = VectorAssembler(inputCols=features, outputCol="__raw").transform(profiles)
    scaled = StandardScaler(inputCol="__raw", outputCol="features", withMean=True).fit(assembled) \
        .transform(assembled)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    spark = profiles.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "cluster int, centre array<double>")
    assigned = model.transform(scaled).withColumn("__f", vector_to_array("features"))
    assigned = assigned.join(F.broadcast(centre_df), "cluster")
    diff = F.zip_with("__f", "centre", lambda a, b: (a - b) * (a - b))
    assigned = assigned.withColumn("distance", F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)))
    stats = assigned.groupBy("cluster").agg(F.avg("distance").alias("__mean"),
                                            F.stddev_pop("distance").alias("__sd"))
    out = assigned.join(F.broadcast(stats), "cluster")
    unusual = F.col("distance") > F.col("__mean") + F.lit(z) * F.coalesce(F.col("__sd"), F.lit(0.0))
    return out.select("user_id", F.col("cluster").cast("int"), "events", "distance", unusual.alias("unusual"))


CATEGORICAL = ["action_kind", "log_kind", "producer", "account_kind"]


def event_features(unified: DataFrame) -> DataFrame:
    """Routed events with a label (producer flagged it abnormal) and raw features."""
    rows = unified.where((F.col("is_login") | F.col("is_auth") | F.col("is_access")) & F.col("event_ms").isNotNull())
    wall = F.timestamp_millis("event_ms")

    def category(c):
        # Empty text is a value of its own; ML attribute names may not be empty.
        return F.when(c == "", F.lit("(none)")).otherwise(c)

    return rows.select(
        "msg_offset", "user_id", "interface_no", "action", "event_ms",
        category(F.col("interface_no")).alias("producer"), category(F.col("action")).alias("action_kind"),
        category(F.lower(F.col("log_type"))).alias("log_kind"), category(F.col("user_type")).alias("account_kind"),
        (F.col("abnormal") != "").cast("double").alias("label"),
        F.hour(wall).cast("double").alias("hour"),
        F.dayofweek(wall).isin(1, 7).cast("double").alias("weekend"),
        ((F.hour(wall) < 9) | (F.hour(wall) >= 18)).cast("double").alias("off_hours"),
        F.log1p(F.greatest(F.coalesce(F.col("rows_affected"), F.lit(0)), F.lit(0)).cast("double")).alias("log_rows"),
        F.log1p(F.length("command").cast("double")).alias("log_command"),
        (F.col("send_to") != "").cast("double").alias("has_recipient"),
        (F.col("result") == "fail").cast("double").alias("failed"))


def abnormal_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = ["hour", "weekend", "off_hours", "log_rows", "log_command", "has_recipient", "failed"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def holdout_auc(unified: DataFrame, test_share: float = 0.2) -> float:
    """Area under the ROC curve on events held out from training."""
    data = event_features(unified)
    train, test = data.randomSplit([1 - test_share, test_share], seed=SEED)
    model = abnormal_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def abnormal_event_model(unified: DataFrame) -> DataFrame:
    """Score every unflagged event by the model's probability of being abnormal."""
    data = event_features(unified)
    model = abnormal_pipeline().fit(data)
    scored = model.transform(data.where(F.col("label") == 0))
    return scored.select("msg_offset", "user_id", "interface_no", "action",
                         F.timestamp_millis("event_ms").alias("event_time"),
                         vector_to_array("probability")[1].alias("score"))
