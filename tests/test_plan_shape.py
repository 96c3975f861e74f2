"""The batch correlator's plan: no Python in it, filters reach the scan, and the events are
shuffled once, by (transaction, bucket)."""

from evlink.plans import correlation
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_correlate_plan(spark):
    df = correlation.correlate_messages(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(topic" in plan
    assert plan.count("hashpartitioning(transaction") >= 1
    assert "REPARTITION_BY_COL" in plan
    assert plan.count("FileScan parquet") == 1


def test_each_payload_is_parsed_once(spark):
    for job in (correlation.decode_events, correlation.validate_messages):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.count("parse_json") == 1, plan


def test_payloads_are_read_by_compiled_code(spark):
    plan = _plan(correlation.decode_events(spark, data_dir("sf0.001")))
    generators = [line for line in plan.splitlines() if "Generate inline" in line]
    assert generators and not any("lambda" in line for line in generators), plan
