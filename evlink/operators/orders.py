"""Orders in which the logs of a transaction commonly arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.operators.correlate import TX, annotated_events, transaction_status
from evlink.spec import DEFAULT_SPEC, STATUS_PENDING, CorrelationSpec


def frequent_orders(events: DataFrame, least_percent: int = 5, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Sequences of two or more types that at least ``least_percent`` of all closed transactions have among
    their accepted events, in this order, with or without others in between.

    Transactions of the same sequence are counted together. Patterns then grow type by type:
    each sequence remembers where its earliest match of a pattern ends, and the next type is
    looked for behind it. Only frequent patterns grow on, since no longer one is more frequent.
    A transaction's accepted events are held as one text with a letter for each.
    """
    letters = {t: chr(ord("A") + i) for i, t in enumerate(spec.types)}
    letter = F.element_at(F.create_map(*[F.lit(x) for pair in letters.items() for x in pair]), F.col("event_type"))
    ordered = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", letter.alias("letter")))), lambda e: e["letter"]), "")
    status = transaction_status(spec, F.bit_or("_bit"), F.max("ts"), F.col("as_of_us"))
    sequences = (annotated_events(events, spec).where("accepted").groupBy(TX, "as_of_us")
                 .agg(ordered.alias("sequence"), status.alias("status")).where(F.col("status") != STATUS_PENDING)
                 .groupBy("sequence").agg(F.count("*").alias("n")).checkpoint())
    total = sequences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    matches = sequences.select("sequence", "n", F.lit("").alias("pattern"), F.lit(0).alias("end"))
    found = []
    while True:
        longer = matches.withColumn("next", F.explode(F.array(*[F.lit(x) for x in letters.values()])))
        longer = longer.select("sequence", "n", F.concat("pattern", "next").alias("pattern"),
                               F.expr("locate(next, sequence, end + 1)").alias("end")).where("end > 0").checkpoint()
        frequent = longer.groupBy("pattern").agg(F.sum("n").alias("n_transactions")).where(F.col("n_transactions") * 100 >= least_percent * total)
        frequent = frequent.checkpoint()
        if frequent.isEmpty():
            break
        found.append(frequent)
        matches = longer.join(frequent.select("pattern"), "pattern", "left_semi")
    rows = sequences.sparkSession.createDataFrame([], "pattern string, n_transactions long")
    for frequent in found[1:]:
        rows = rows.union(frequent)
    types = F.transform(F.split("pattern", ""), lambda x: F.element_at(F.create_map(*[F.lit(v) for t, l in letters.items() for v in (l, t)]), x))
    return rows.select(F.array_join(types, ">").alias("pattern"), F.length("pattern").cast("long").alias("n_types"), "n_transactions",
                       (F.col("n_transactions") / total).alias("share"))
