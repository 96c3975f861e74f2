"""How long incomplete transactions stay silent before they go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlink.functions.timecols import micros
from evlink.operators.correlate import TX, in_scope, materialized_bounds, with_gaps
from evlink.spec import DEFAULT_SPEC, CorrelationSpec

_RANGE_BITS = 16  # waits of about a minute's span are added up in one task


def resume_survival(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """The share of silent, incomplete transactions that stay silent for longer than each wait (the
    Kaplan-Meier estimate), with no timeout applied.

    Every event after which its transaction still lacks a type is one observation. It ends with the
    transaction's next event (resumed) or with the latest event of all (cut off: it only counts as at risk up to
    then). One row per wait in whole milliseconds at which any resumed.
    """
    gaps = with_gaps(events, spec).where("gap_us is not null and (_t_cover is null or _k <= _t_cover)")
    resumed = gaps.select(F.floor(F.col("gap_us") / 1000).alias("wait_ms"), F.lit(1).alias("resumed"))
    bounds = materialized_bounds(in_scope(events, spec), spec)
    last = bounds.groupBy(TX).agg(F.max("_b_last").alias("last"), F.max("_t_cover").alias("cover")).where("cover is null")
    latest = bounds.agg(micros(F.max("_b_last"))).scalar()
    waiting = last.select(F.floor((latest - micros(F.col("last"))) / 1000).alias("wait_ms"), F.lit(0).alias("resumed"))
    waits = (resumed.union(waiting).groupBy("wait_ms").agg(F.sum("resumed").alias("n_resumed"), F.count("*").alias("n"))
             .withColumn("_range", F.shiftright("wait_ms", _RANGE_BITS)).checkpoint())

    # Longer waits are at risk too: add up the ranges first, then the waits of each range.
    later = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    sums = waits.groupBy("_range").agg(F.sum("n").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))
    here = Window.partitionBy("_range").orderBy(F.desc("wait_ms"))
    at_risk = (waits.join(sums, "_range").withColumn("n_at_risk", F.col("_later") + F.sum("n").over(here))
               .where("n_resumed > 0").withColumn("_log", F.log1p(-F.col("n_resumed") / F.col("n_at_risk"))).checkpoint())
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = at_risk.groupBy("_range").agg(F.sum("_log").alias("_l")).select("_range", F.coalesce(F.sum("_l").over(earlier), F.lit(0.0)).alias("_before"))
    up_to = Window.partitionBy("_range").orderBy("wait_ms")
    survival = F.when(F.col("n_resumed") == F.col("n_at_risk"), F.lit(0.0)).otherwise(F.exp(F.col("_before") + F.sum("_log").over(up_to)))
    return at_risk.join(sums, "_range").select("wait_ms", "n_resumed", "n_at_risk", survival.alias("survival"))
