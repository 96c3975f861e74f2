"""Transaction attributes from the transactions service's change log, and enrichment.

The change log (``txn_context``) has one row per change: create 'c', update 'u' or delete 'd',
with a change sequence number ``change_id`` that orders a transaction's changes. Source clocks
are skewed, so ``changed_at`` is never used for ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlink.functions.ids import base_transaction
from evlink.spec import STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING

TX = "transaction"
OP_DELETE = "d"
CONTEXT_COLUMNS = ["transaction", "change_id", "merchant_id", "account_id", "channel", "country",
                   "amount", "currency", "created_at", "changed_at"]
ATTRIBUTES = ["merchant_id", "account_id", "channel", "country", "amount", "currency"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Exact repeated change rows count once."""
    return changes.distinct()


def merge_changes(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Apply changes to a keyed table: per transaction the change with the largest change_id
    wins, and a winning delete removes the row.

    ``current`` is an earlier result of this function (or None). Applying the same changes
    again, or in any order, gives the same table, because the winner is chosen by change_id.
    """
    rows = distinct_changes(changes).select(*CONTEXT_COLUMNS, "op")
    if current is not None:
        rows = rows.unionByName(current.select(*CONTEXT_COLUMNS).withColumn("op", F.lit("u")))
    latest = rows.groupBy(TX).agg(F.max_by(F.struct(*CONTEXT_COLUMNS, "op"), "change_id").alias("w"))
    return latest.select("w.*").where(F.col("op") != OP_DELETE).select(*CONTEXT_COLUMNS)


def current_context(changes: DataFrame) -> DataFrame:
    """The attributes now in effect per transaction (deleted transactions have none)."""
    return merge_changes(changes)


def context_history(changes: DataFrame) -> DataFrame:
    """One row per change with the period it was current: valid_from is its changed_at,
    valid_to the next change's changed_at (null for the last)."""
    w = Window.partitionBy(TX).orderBy("change_id")
    last = Window.partitionBy(TX)
    df = distinct_changes(changes)
    return df.select(
        TX, "change_id", F.row_number().over(w).cast("int").alias("version"), "op",
        "merchant_id", "amount", "currency", "channel",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
        ((F.col("change_id") == F.max("change_id").over(last)) & (F.col("op") != OP_DELETE))
        .alias("is_current"))


def enrich(results: DataFrame, context: DataFrame) -> DataFrame:
    """Left join of correlated records with current attributes on the id cut before '('.

    The context side has one row per transaction, so the join never multiplies rows. Spark
    broadcasts it only when its measured size is under the broadcast threshold.
    """
    ctx = context.select(F.col(TX).alias("_ctx_tx"), *ATTRIBUTES)
    return (results.withColumn("_base", base_transaction(F.col(TX)))
            .join(ctx, F.col("_base") == F.col("_ctx_tx"), "left")
            .drop("_base", "_ctx_tx"))


def enrich_as_of_close(closed: DataFrame, changes: DataFrame) -> DataFrame:
    """Attributes in effect when each closed transaction closed: among its changes made at or
    before its last_seen, the one with the largest change_id; none when that is a delete."""
    ch = distinct_changes(changes).select(
        F.col(TX).alias("_ctx_tx"), "change_id", "op", "merchant_id", "channel", "amount",
        "currency", "changed_at")
    keyed = closed.select(TX, "status", "last_seen").withColumn("_base", base_transaction(F.col(TX)))
    cand = (keyed.join(ch, (F.col("_base") == F.col("_ctx_tx"))
                       & (F.col("changed_at") <= F.col("last_seen")))
            .groupBy(TX).agg(F.max_by(F.struct("change_id", "op", "merchant_id", "channel",
                                                "amount", "currency"), "change_id").alias("c")))
    out = keyed.join(cand, TX, "left")
    live = F.col("c.op") != OP_DELETE
    return out.select(
        TX, "status", "last_seen", F.col("c.change_id").alias("change_id"),
        *[F.when(live, F.col(f"c.{a}")).alias(a) for a in ("merchant_id", "channel", "amount",
                                                           "currency")])


def orphan_transactions(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Correlated ids with no change rows ('no_context') and change ids with no events
    ('no_events'); ids of results are cut before their first '('."""
    event_ids = results.select(base_transaction(F.col(TX)).alias(TX)).distinct()
    ctx_ids = changes.select(TX).distinct()
    no_ctx = event_ids.join(ctx_ids, TX, "left_anti").withColumn("side", F.lit("no_context"))
    no_ev = ctx_ids.join(event_ids, TX, "left_anti").withColumn("side", F.lit("no_events"))
    return no_ctx.unionByName(no_ev)


def _status_counts():
    return [F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
            for s in (STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING)]


def merchant_outcomes(enriched: DataFrame) -> DataFrame:
    """Completed, expired and pending transactions per merchant, and the completion rate."""
    out = enriched.groupBy("merchant_id").agg(*_status_counts())
    closed = F.col("n_complete") + F.col("n_expired")
    return out.withColumn("completion_rate", F.when(closed > 0, F.col("n_complete") / closed))


def country_channel_rollup(enriched: DataFrame) -> DataFrame:
    """Outcome counts by country and channel, with subtotals per country and a grand total."""
    amount = F.sum(F.when(F.col("status") == STATUS_COMPLETE, F.col("amount")))
    out = enriched.rollup("country", "channel").agg(
        *_status_counts(),
        F.coalesce(amount, F.lit(0)).cast("decimal(28,2)").alias("complete_amount"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("country_channel"))
             .when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("all")))
    return out.select(level.alias("level"), "country", "channel", "n_complete", "n_expired",
                      "n_pending", "complete_amount")


def expired_amount_by_currency(enriched: DataFrame) -> DataFrame:
    """Current amount of expired transactions per currency."""
    exp = enriched.where(F.col("status") == STATUS_EXPIRED)
    return exp.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_expired"), F.count("amount").alias("n_with_amount"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))


def apply_changes(spark, changes: DataFrame, table_dir: str) -> str:
    """Upsert a batch of changes into the keyed attribute table stored under ``table_dir``.

    Each application writes a new version folder (``version=<n>``) from the latest one, so a
    reader always sees a complete version and a failed run leaves the previous one in place.
    Deletes remove their rows. Returns the new version's folder.
    """
    from evlink.operators.persist import read_store
    current = read_store(spark, table_dir)
    version = 0
    if current is not None:
        version = current.agg(F.max("version")).collect()[0][0]
        current = current.where(F.col("version") == version).drop("version")
    merged = merge_changes(changes, current)
    path = f"{table_dir}/version={version + 1}"
    merged.write.mode("overwrite").parquet(path)
    return path
