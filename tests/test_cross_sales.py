import datetime as dt

from leadflow.operators.ordering import best_before, time_block
from leadflow.plans import cross_sales, cross_units
from leadflow.sources.tables import Tables
from tests.compare import assert_same, duck


def test_links_between_units(spark, base_dir):
    assert_same(cross_units.cross_unit_lead_links(spark, base_dir), cross_units.CROSS_UNIT_LEAD_LINKS_SQL, base_dir)


def test_best_before_is_strict_and_crosses_blocks(spark):
    day = dt.datetime(2024, 1, 1)
    times = [0, 0, 1, 8, 8, 30, 31, 400]
    rows = [("k", i, day + dt.timedelta(days=d), i * 7 % 5) for i, d in enumerate(times)] + [("other", 99, day, 9)]
    df = spark.createDataFrame(rows, "key string, id int, at timestamp_ntz, v int")
    found = {r.id: r.best for r in best_before(df, ["key"], "at", {"best": df.v}, time_block("at")).collect()}
    assert found == {i: max((w for k, _, b, w in rows if k == key and b < at), default=None) for key, i, at, _ in rows}


def test_each_cross_sold_loan_lead_once(spark, base_dir):
    rows = cross_sales.cross_sales_visibility(spark, base_dir).collect()
    con = duck(base_dir)
    want = con.execute("""SELECT id FROM loan_leads WHERE lower(trim(utm_source)) = 'counselling-desk'
                          AND created_at + INTERVAL 330 MINUTE >= TIMESTAMP '2023-01-01'""").fetchall()
    assert rows and sorted(r.lead_id for r in rows) == sorted(i for i, in want)
    stages = dict(con.execute("""SELECT lead_id, min(history_date) + INTERVAL 330 MINUTE FROM loan_status_history
                                 WHERE status = 'SANCTIONED' AND is_repeated = 0 GROUP BY 1""").fetchall())
    assert all(r.sanctioned_at == stages.get(r.lead_id) for r in rows)


def test_source_is_the_latest_counselling_lead_before_the_loan_lead(spark, base_dir):
    """Made-up people: several counselling leads before and after the loan lead, and a closer housing lead."""
    t = Tables(spark, base_dir)
    at = lambda day: dt.datetime(2024, 5, day)
    leads = {"leads": [(1, 1, "+91 90000-00001", "", "A"), (2, 3, None, "Ann@x.y", "B"), (3, 9, "9000000001", "ann@x.y", "C"),
                       (4, 2, "9000000001", None, "D"), (5, 1, "", "", "E")],
             "loan_leads": [(10, 5, "090000 00001", "ANN@x.y", "L"), (11, 1, "9000000001", None, "M"), (12, 5, "", None, "N")],
             "housing_leads": [(20, 4, None, "ann@X.Y", "H")]}
    for table, rows in leads.items():
        own = t[table]
        made = spark.createDataFrame([(i, at(d), p, e, s) for i, d, p, e, s in rows],
                                     "id long, created_at timestamp_ntz, phone string, email string, status string")
        given = {"utm_source": "Counselling-Desk "} if table == "loan_leads" else {}
        t._frames[table] = made.selectExpr(*[
            c if c in made.columns else f"CAST({repr(given[c]) if c in given else 'NULL'} AS {kind}) AS {c}"
            for c, kind in own.dtypes])
    found = {r.lead_id: (r.source_lead_id, r.source_status) for r in cross_sales.cross_sales_visibility_of(t).collect()}
    assert found == {10: (2, "B"), 11: (None, None), 12: (None, None)}
