import pytest

from leadflow.plans import lead_labels as LL
from tests.compare import assert_same

CASES = [
    (LL.tag_flags, LL.TAG_FLAGS_SQL),
    (LL.dest_country_label, LL.DEST_COUNTRY_LABEL_SQL),
    (LL.level_of_study_class, LL.LEVEL_OF_STUDY_CLASS_SQL),
    (LL.presales_level_class, LL.PRESALES_LEVEL_CLASS_SQL),
    (LL.intake_labels, LL.INTAKE_LABELS_SQL),
    (LL.passport_label, LL.PASSPORT_LABEL_SQL),
    (LL.nationality_class, LL.NATIONALITY_CLASS_SQL),
    (LL.lead_category, LL.LEAD_CATEGORY_SQL),
    (LL.paid_medium_label, LL.PAID_MEDIUM_LABEL_SQL),
    (LL.score_bucket, LL.SCORE_BUCKET_SQL),
    (LL.presales_channel, LL.PRESALES_CHANNEL_SQL),
    (LL.inclusion_flag, LL.INCLUSION_FLAG_SQL),
    (LL.lead_assignee_class, LL.LEAD_ASSIGNEE_CLASS_SQL),
    (LL.utm_labels, LL.UTM_LABELS_SQL),
    (LL.lost_timing_flags, LL.LOST_TIMING_FLAGS_SQL),
    (LL.lead_contact_keys, LL.LEAD_CONTACT_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_score_bucket_edges(spark):
    from leadflow.functions.labels import score_bucket
    df = spark.createDataFrame([(v,) for v in [0.0, 10.0, 10.5, 91.0, -1.0, None, 100.5, 0.1]], "s double")
    got = [r[0] for r in df.select(score_bucket("s")).collect()]
    assert got == ["0", "1-10", "11-20", "91-100", "undi", "undi", "91-100", "1-10"]


def test_phone_key_takes_last_ten_then_digits(spark):
    from leadflow.functions.text import phone_key
    df = spark.createDataFrame([("+91 98765-43210",), (None,), ("None",)], "p string")
    assert [r[0] for r in df.select(phone_key("p")).collect()] == ["876543210", "", ""]
