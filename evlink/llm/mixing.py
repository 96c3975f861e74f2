"""Mixing sources to target weights, to the exact word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlink.llm.totals import random_key, with_running_total

WORDS = r"[^\x20\x09-\x0D]+"


def cycling_weights(*weights: float) -> Column:
    """Weights for the sources in code point order (null last), repeating from the start."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, total: float, least: float = 0.0,
                   most: float = 2.0) -> DataFrame:
    """Targets per source (place, size: long): ``total`` times all sizes, shared by weight, with
    each source between ``least`` and ``most`` times its size; what a bound cuts off or adds is
    shared again by weight among the others.

    A source's target is then its weight times one common level, within its bounds. The sum of
    the targets grows piecewise linearly with that level, with a bend wherever a source meets a
    bound, so the level lies between two neighbouring bends. The table has one row per source.
    """
    w = sizes.withColumn("w", weight).withColumns({"low": F.col("size") * least, "high": F.col("size") * most})
    bends = w.select(F.explode(F.array(
        F.struct((F.col("low") / F.col("w")).alias("x"), F.col("w").alias("slope")),
        F.struct((F.col("high") / F.col("w")).alias("x"), (-F.col("w")).alias("slope")))).alias("b")).select("b.*")
    so_far = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    sums = w.agg(F.sum("size").alias("all"), F.sum("low").alias("low")).first()
    if not sums["all"]:
        return w.select("place", F.lit(0.0).alias("target"))
    rest = total * sums["all"] - sums["low"]
    bends = (bends.groupBy("x").agg(F.sum("slope").alias("slope"))
             .select("x", F.sum("slope").over(so_far).alias("s"), F.sum(F.col("slope") * F.col("x")).over(so_far).alias("sx"))
             .where(F.col("x") * F.col("s") - F.col("sx") <= rest))
    last = bends.orderBy(F.desc("x")).first()
    level = last["x"] if last["s"] < 1e-9 else (rest + last["sx"]) / last["s"]
    return w.select("place", F.greatest("low", F.least("high", F.lit(level) * F.col("w"))).alias("target"))


def mix_sources(documents: DataFrame, weight: Column, total: float = 1.5, least: float = 0.0,
                most: float = 2.0, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How often, and at the cut how far, a mix of sources takes each document.

    Returns one row per document: the id, ``size`` (words; 0 for a null text), ``source_size`` and
    ``target`` of its source, ``taken`` (words taken, repeats counted) and ``row_key``. A source's documents
    are taken in the order of random keys; whole epochs repeat all of them, and the last one stops
    at the exact word where the target, rounded, is met. ``weight`` may use ``place``, the
    source's position in code point order, null last. Reruns give the same mix. Documents without
    a source form a source; rows without id, and repeated rows, are documents like others.
    """
    d = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                         F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                         random_key(seed, F.col(id_column), F.col(text_column)).alias("key")).checkpoint()
    sources = (d.groupBy("source").agg(F.sum("size").alias("size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .checkpoint())
    targets = source_targets(sources.select("place", "size"), weight, total, least, most)
    sources = sources.join(targets, "place").select(
        F.col("source").alias("s"), "place", F.col("size").alias("source_size"), "target")
    d = d.join(sources, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    d = with_running_total(d, "place", "key", {"before": "size"}, ties=["id"])
    target = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    rest = target - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return d.select(F.col("id").alias(id_column), "size", "source_size", "target",
                    taken.cast("long").alias("taken"), F.col("key").alias("row_key"))


def repeat_by_mix(documents: DataFrame, mix: DataFrame, seed: int = 0, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The documents of a mix, each as often as the mix takes any of its words; texts stay whole.
    A text without words is taken once. ``seed`` is the one given to ``mix_sources``."""
    times = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size")))
    times = mix.groupBy(F.col("row_key").alias("_key")).agg(F.ceil(F.avg(times)).cast("int").alias("_times"))
    keyed = documents.withColumn("_key", random_key(seed, F.col(id_column), F.col(text_column)))
    return (keyed.join(times.where("_times > 0"), "_key")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*documents.columns))
