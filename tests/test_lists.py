import pytest

from leadflow.plans import lists as LS
from tests.compare import assert_same

CASES = [
    (LS.live_qualified, LS.LIVE_QUALIFIED_SQL),
    (LS.lost_lead_extract, LS.LOST_LEAD_EXTRACT_SQL),
    (LS.partner_leads_repeated, LS.PARTNER_LEADS_REPEATED_SQL),
    (LS.partner_leads_new, LS.PARTNER_LEADS_NEW_SQL),
    (LS.local_day_snapshot, LS.LOCAL_DAY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_partner_outputs_partition_the_sheet(spark, base_dir):
    rep = LS.partner_leads_repeated(spark, base_dir).count()
    new = LS.partner_leads_new(spark, base_dir).count()
    assert rep + new == spark.read.parquet(f"{base_dir}/partner_leads.parquet").count()
    assert rep > 0 and new > 0


def test_live_list_newest_first(spark, sf001):
    dates = [r.created_date for r in LS.live_qualified(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True) and dates


@pytest.mark.parametrize("query,sql,day", [(LS.lost_lead_extract, LS.LOST_LEAD_EXTRACT_SQL, "2025-08-29"),
                                           (LS.local_day_snapshot, LS.LOCAL_DAY_SNAPSHOT_SQL, "2025-12-07")])
def test_matches_reference_sql_on_a_busy_day(spark, sf001, query, sql, day):
    found = query(spark, sf001, as_of=day)
    assert found.count() > 0
    assert_same(found, sql.replace("2026-01-01", day), sf001)


def test_snapshot_publication_keeps_a_complete_version(spark, sf001, tmp_path):
    from leadflow.sources.sinks import read_current
    root = str(tmp_path / "snapshot")
    LS.publish_local_day_snapshot(spark, sf001, root, as_of="2025-06-01")
    first = read_current(spark, root).count()
    LS.publish_local_day_snapshot(spark, sf001, root, as_of="2025-06-01")
    assert read_current(spark, root).count() == first
