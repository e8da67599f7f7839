import pytest

from leadflow.plans import applications as AP
from leadflow.plans import notes as NP
from tests.compare import assert_same

CASES = [
    (NP.html_note_text, NP.HTML_NOTE_TEXT_SQL),
    (NP.last_two_notes, NP.LAST_TWO_NOTES_SQL),
    (NP.note_digest, NP.NOTE_DIGEST_SQL),
    (AP.application_status_dates, AP.APPLICATION_STATUS_DATES_SQL),
    (AP.application_pft_times, AP.APPLICATION_PFT_TIMES_SQL),
    (AP.application_tat, AP.APPLICATION_TAT_SQL),
    (AP.chosen_lead_per_student, AP.CHOSEN_LEAD_PER_STUDENT_SQL),
    (AP.latest_conversion_form, AP.LATEST_CONVERSION_FORM_SQL),
    (AP.first_aip_date, AP.FIRST_AIP_DATE_SQL),
    (AP.first_offer_date, AP.FIRST_OFFER_DATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_html_cleaning_example(spark):
    from leadflow.functions.text import html_to_text
    df = spark.createDataFrame([("<p>a &lt;b&gt; c</p>",), ("  <div>x</div>\t ",)], "n string")
    assert [r[0] for r in df.select(html_to_text("n")).collect()] == ["a  c\n", "x\n\t"]
