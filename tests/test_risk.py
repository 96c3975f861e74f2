"""The expiry risk model on held-out closed transactions."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from evlink.operators import context as C
from evlink.operators import risk
from evlink.plans.audits import detail
from evlink.plans.downstream import changes
from tests.conftest import data_dir


def test_held_out_auc(spark):
    root = data_dir("sf0.01")
    snaps = risk.snapshots(detail(spark, root), C.current_context(changes(spark, root)))
    rows = risk.training_rows(snaps).withColumn("_fold", F.abs(F.hash("transaction")) % 5)
    train, test = rows.where("_fold <> 0"), rows.where("_fold = 0")
    model = risk._pipeline(risk.DEFAULT_SPEC).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_scores_are_probabilities_for_pending_only(spark):
    from evlink.plans.downstream import expiry_risk_model
    out = expiry_risk_model(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert all(0.0 <= r.p_expire <= 1.0 for r in rows)
    pending = detail(spark, data_dir("sf0.01")).where("status = 'pending'").count()
    assert len(rows) == pending
