"""Batch jobs that write outputs: reruns change nothing."""

from evlink.operators import context as C
from evlink.plans import correlation
from evlink.plans.downstream import changes
from tests.conftest import data_dir


def test_batch_correlator_outputs_are_idempotent(spark, scratch):
    root = data_dir("sf0.001")
    out = correlation.run_batch_correlator(spark, root, f"{scratch}/out")
    first = {k: spark.read.parquet(v).count() for k, v in out.items()}
    correlation.run_batch_correlator(spark, root, f"{scratch}/out")
    again = {k: spark.read.parquet(v).count() for k, v in out.items()}
    assert first == again
    res = correlation.correlate_messages(spark, root)
    assert first["complete"] == res.where("status = 'complete'").count()
    assert first["expired"] == res.where("status = 'expired'").count()
    rejects = correlation.validate_messages(spark, root).where("verdict NOT IN ('ok', 'unknown_topic')")
    assert first["quarantine"] == rejects.count()


def test_context_table_versions(spark, scratch):
    ch = changes(spark, data_dir("sf0.001"))
    table = f"{scratch}/ctx"
    p1 = C.apply_changes(spark, ch, table)
    p2 = C.apply_changes(spark, ch, table)
    a, b = spark.read.parquet(p1), spark.read.parquet(p2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == C.current_context(ch).count()
