from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow.plans import loss_analysis as LA
from leadflow.plans import propensity as PR
from leadflow.sources.tables import Tables
from tests.compare import assert_same


def test_lost_reason_grouping_matches_sql(spark, base_dir):
    assert_same(LA.lost_reason_grouping(spark, base_dir), LA.LOST_REASON_GROUPING_SQL, base_dir)


def test_lost_reason_themes_cover_common_reasons(spark, sf001):
    df = LA.lost_reason_grouping(spark, sf001)
    themes = {r.reason_key: r.theme for r in df.select("reason_key", "theme").distinct().collect()}
    assert themes.get("not responding") == "unreachable" and themes.get("junk lead") == "data_quality"
    assert themes.get("budget issue") == "financial" and themes.get(None) == "unspecified"


def test_propensity_beats_chance_on_held_out_leads(spark, sf001):
    t = Tables(spark, sf001)
    feats = PR.lead_features(t).where(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.7, 0.3], seed=5)
    model = PR.propensity_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_propensity_scores_open_leads(spark, sf001):
    df = PR.lead_enrolment_propensity(spark, sf001)
    rows = df.collect()
    assert rows and all(0.0 <= r.enrol_probability <= 1.0 for r in rows)
    assert all(r.cur_status != "LOST" for r in rows)
