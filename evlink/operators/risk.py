"""Expiry risk: which open transactions are likely to expire.

Training examples are snapshots of closed transactions, taken each time a new required type
first arrived (at most one per type, so a busy transaction adds at most five rows). A snapshot
holds what is known about an open transaction at that moment: the types seen, how long since
its first event, its hour of day and its current attributes. The label is whether the
transaction went on to expire. Pending transactions are scored on their snapshot now. The model
is a logistic regression trained with Spark ML, so training is a distributed aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.functions.ids import base_transaction
from evlink.operators.audits import missing_array
from evlink.operators.correlate import TX, _first_col
from evlink.spec import DEFAULT_SPEC, STATUS_EXPIRED, STATUS_PENDING, CorrelationSpec

FEATURES = ["n_types", "elapsed_s", "hour", "log_amount"]


def snapshots(detail: DataFrame, context: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC
              ) -> DataFrame:
    """One row per transaction and first arrival of a type: the types seen so far (bits
    ``has_<type>``), seconds since the first event, hour of day and attributes.

    ``context`` holds current attributes per transaction (``current_context``).
    """
    firsts = F.array(*[F.struct(F.col(_first_col(t)).alias("k"), F.lit(i).alias("i"))
                       for i, t in enumerate(spec.types)])
    arrived = F.array_sort(F.filter(firsts, lambda e: e["k"].isNotNull()))
    df = (detail.select(TX, "status", "first_seen", "mask", arrived.alias("arrived"))
          .select("*", F.posexplode("arrived").alias("pos", "e"))
          .withColumn("seen", F.aggregate(F.slice("arrived", 1, F.col("pos") + 1),
                                          F.lit(0).cast("long"),
                                          lambda acc, e: acc.bitwiseOR(
                                              F.pow(F.lit(2), e["i"]).cast("long")))))
    df = df.withColumn("n_types", F.col("pos") + 1)
    df = df.withColumn("elapsed_s", (F.unix_micros(F.col("e.k.ts")) - F.unix_micros("first_seen")) / 1e6)
    df = df.withColumn("hour", F.hour(F.col("e.k.ts")).cast("double"))
    for i, t in enumerate(spec.types):
        df = df.withColumn(f"has_{t}", F.col("seen").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("double"))
    ctx = context.select(F.col(TX).alias("_ctx"), "channel", "amount")
    df = (df.withColumn("_base", base_transaction(F.col(TX)))
          .join(ctx, F.col("_base") == F.col("_ctx"), "left").drop("_base", "_ctx"))
    df = df.withColumn("log_amount", F.log1p(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))))
    df = df.withColumn("channel", F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")))
    is_last = F.col("pos") == F.size("arrived") - 1
    return df.withColumn("is_current", is_last).drop("arrived", "e", "seen", "amount")


def _pipeline(spec: CorrelationSpec) -> Pipeline:
    idx = StringIndexer(inputCol="channel", outputCol="channel_idx", handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["channel_idx"], outputCols=["channel_vec"], handleInvalid="keep")
    cols = FEATURES + [f"has_{t}" for t in spec.types] + ["channel_vec"]
    vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, ohe, vec, lr])


def training_rows(snaps: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Snapshots of closed transactions taken before they closed, labelled 1 when expired."""
    closed = snaps.where(F.col("status") != STATUS_PENDING)
    return (closed.where(F.col("n_types") < len(spec.types))
            .withColumn("label", (F.col("status") == STATUS_EXPIRED).cast("double")))


def fit(snaps: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC):
    return _pipeline(spec).fit(training_rows(snaps, spec))


def score_pending(model, snaps: DataFrame, detail: DataFrame,
                  spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Each pending transaction's probability of expiring, from its current snapshot."""
    cur = snaps.where((F.col("status") == STATUS_PENDING) & F.col("is_current"))
    scored = model.transform(cur)
    p = vector_to_array(F.col("probability"))[1]
    info = detail.where(F.col("status") == STATUS_PENDING).select(
        TX, "last_seen", "n_events", missing_array(spec).alias("missing"))
    return (scored.select(TX, "n_types", p.alias("p_expire"))
            .join(info, TX)
            .select(TX, "last_seen", "n_events", "n_types", "missing", "p_expire"))
