"""Making stored results fuller: gaps of expired records filled with late logs, quarantined records
recovered by their message key, and transactions rejoined whose id was written in several ways."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlink.functions.ids import canonical_transaction
from evlink.operators import correlate as corr
from evlink.operators.correlate import TX
from evlink.spec import DEFAULT_SPEC, STATUS_COMPLETE, STATUS_EXPIRED, CorrelationSpec


def repair_expired(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                   as_of: datetime | None = None) -> DataFrame:
    """Expired transactions with the types they missed filled from events that came after the close.

    The last late event of a missing type gives its log, a null one too; types that arrived in time
    keep their value. One row per transaction that gains a type: the slots, ``filled`` (the types
    gained), ``is_full`` (none is missing any more) and ``repaired_at`` (latest time among the
    events used). One aggregate gives both the accepted and the late log of each type.
    """
    def last_log(kind: str, wanted: Column) -> Column:
        return F.max_by(F.struct("log", "ts"), F.when(wanted & (F.col("event_type") == kind), F.col("_k")))

    accepted = F.col("accepted")
    per_tx = corr.annotated_events(events, spec, as_of).groupBy(TX, "as_of_us").agg(
        *[last_log(t, accepted).alias(f"_kept_{t}") for t in spec.types],
        *[last_log(t, ~accepted).alias(f"_late_{t}") for t in spec.types],
        F.max(F.when(accepted, F.col("ts"))).alias("last_seen"),
        F.bit_or(F.when(accepted, F.col("_bit"))).alias("mask"))
    status = corr.transaction_status(spec, F.col("mask"), F.col("last_seen"), F.col("as_of_us"))
    value = {t: F.coalesce(f"_kept_{t}", f"_late_{t}") for t in spec.types}
    used = {t: F.col(f"_kept_{t}").isNull() & F.col(f"_late_{t}").isNotNull() for t in spec.types}
    return per_tx.where(status == STATUS_EXPIRED).select(
        TX, *[value[t]["log"].alias(spec.slot(t)) for t in spec.types],
        F.array_compact(F.array(*[F.when(used[t], F.lit(t)) for t in spec.types])).alias("filled"),
        F.forall(F.array(*[value[t].isNotNull() for t in spec.types]), lambda found: found).alias("is_full"),
        F.array_max(F.array(*[F.when(used[t], F.col(f"_late_{t}.ts")) for t in spec.types])).alias("repaired_at"),
    ).where(F.size("filled") > 0)


def correlate_recovered(events: DataFrame, recovered: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC
                        ) -> DataFrame:
    """Correlate again the transactions that gain ``recovered`` events (one row per record).

    Gives their new record with ``old_status``, the status without those events (null if there was
    none), and ``n_recovered``. Only events of these transactions are correlated, and they are written to
    the checkpoint folder once, since both correlations read them twice; the latest time is that of all events.
    """
    gained = recovered.groupBy(TX).agg(F.count(F.lit(1)).alias("n_recovered"))
    touched = events.join(gained, TX, "left_semi").checkpoint()
    both = touched.unionByName(recovered)
    before = events.agg(F.max("ts")).first()[0]
    latest = max(filter(None, [before, recovered.agg(F.max("ts")).first()[0]]), default=None)
    old = corr.correlate(touched, spec, before).select(TX, F.col("status").alias("old_status"))
    return (corr.correlate(both, spec, latest).join(gained, TX).join(old, TX, "left")
            .select(TX, "old_status", "status", *spec.slots, "n_events", "n_recovered", "last_seen"))


def merge_split(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC, as_of: datetime | None = None) -> DataFrame:
    """Correlate the events of ids that differ only by case, outer white space or a '(...)' suffix as
    one transaction, named by what the ids have in common.

    One row per such transaction: its record, ``n_variants`` (ids it was split into) and
    ``n_complete_before`` (those that were complete by themselves). Ids of which nothing remains are never joined. Only
    events of split transactions are correlated, and they are written to the checkpoint folder once, since both
    correlations read them twice; ``as_of`` is the latest time of all events by default.
    """
    as_of = as_of or events.agg(F.max("ts")).first()[0]
    whole = canonical_transaction(F.col(TX))
    variants = (events.groupBy(whole.alias("_whole")).agg(F.count_distinct(TX).alias("n_variants"))
                .where("n_variants > 1 and _whole <> ''").checkpoint())
    split = events.withColumn("_whole", whole).join(variants.select("_whole"), "_whole", "left_semi").checkpoint()
    before = (corr.correlate(split.drop("_whole"), spec, as_of).groupBy(whole.alias("_whole"))
              .agg(F.count_if(F.col("status") == STATUS_COMPLETE).alias("n_complete_before")))
    merged = corr.correlate(split.withColumn(TX, F.col("_whole")).drop("_whole"), spec, as_of)
    return (merged.join(variants.join(before, "_whole"), F.col(TX) == F.col("_whole"))
            .select(TX, "status", *spec.slots, "n_events", "last_seen", "n_variants", "n_complete_before"))
