"""Category and bucket labels of leads.

Each rule returns a Column built from Spark SQL text (one parse per rule);
arguments are column names or SQL expressions. The value lists below are the
business's own spellings and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column

from leadflow.functions.sqltext import case, expr, in_list, q

# Destination country: lower-cased free text -> group (no trimming).
COUNTRY_GROUPS = {
    "USA": ["usa", "united states", "united-states", "us"],
    "UK": ["uk", "united kingdom", "united-kingdom"],
    "Ireland": ["ireland"],
    "Canada": ["canada"],
    "Australia": ["australia"],
    "NZ": ["new zealand", "new-zealand"],
    "India": ["india"],
    "Germany": ["germany"],
}
# The live-counselling list uses the same groups without Germany.
LIVE_COUNTRY_GROUPS = {k: v for k, v in COUNTRY_GROUPS.items() if k != "Germany"}

# Pre-sales report grouping of level of study, common misspellings included.
PRESALES_LEVELS = {
    "Masters": ["masters", "master", "master's", "mastres", "mastes"],
    "Bachelors": ["bachelors", "bachelor", "bachelor's", "bachlor", "bachlors"],
    "PhD": ["phd"],
    "Diploma": ["diploma"],
}

# Sources that mark business-development leads (exact spellings).
BD_SOURCES = ["Institution - Help Desk", "Institution - Seminar", "institution-help-desk",
              "institution-seminar", "institution-sponsorship", "business-development"]
# Paid marketing mediums (case-sensitive).
PAID_MEDIUMS = ["cpc", "ppc", "nestpick", "paid", "ads"]
# Sister-brand sources that make a lead a cross-sale (upper-cased).
CROSS_SALES_SOURCES = ["UNICORN-APP", "UNICORN-STAY", "UNICORN-STAY-HYD", "UNICORNZ"]

# Ageing ladders in days: (low, high, label); negative days are invalid.
AGEING_BUCKETS = [(0, 11, "1. 0 to 11 days"), (12, 30, "2. 12 to 30 days"),
                  (31, 60, "3. 31 to 60 days"), (61, 100, "4. 61 to 100 days")]
AGEING_OVER = "5. > 100 days"
AGEING_QL_BUCKETS = [(0, 1, "1. 0 to 1 days"), (2, 3, "2. 2 to 3 days")]
AGEING_QL_OVER = "3. > 3 days"
INVALID_AGEING = "Invalid Ageing"

# Pre-sales marketing channels, in report order.
CHANNELS = ["google-search", "google-others", "instagram", "unicorn-app", "bing", "moengage", "others"]


def grouped_sql(c: str, groups: dict[str, list[str]], default: str | None) -> str:
    """Map values to their group name by exact membership; first group wins."""
    return case([(f"{c} IN ({in_list(v)})", q(name)) for name, v in groups.items()],
                q(default) if default is not None else None)


def dest_country(country: str, groups: dict[str, list[str]] = COUNTRY_GROUPS) -> Column:
    return expr(grouped_sql(f"lower({country})", groups, "ROW"))


def level_of_study_class(level: str) -> Column:
    """Masters / Bachelors / Diploma / Phd / Null / Others of the lead mart."""
    lv = f"lower({level})"
    return expr(case([
        (f"{lv} LIKE '%master%' OR {lv} IN ('mba', 'msc')", "'Masters'"),
        (f"{lv} LIKE '%bachelor%' OR {lv} IN ('ug', 'graduate')", "'Bachelors'"),
        (f"{lv} IN ('pg-diploma', 'diploma')", "'Diploma'"),
        (f"{lv} = 'phd'", "'Phd'"),
        (f"{lv} IS NULL OR {lv} = ''", "'Null'"),
    ], "'Others'"))


def presales_level(level: str) -> Column:
    return expr(grouped_sql(f"lower({level})", PRESALES_LEVELS, "Blank"))


def _term(d: str) -> str:
    return f"CASE WHEN month({d}) BETWEEN 1 AND 6 THEN 'Spring' WHEN month({d}) BETWEEN 7 AND 12 THEN 'Fall' END"


def intake_term(intake: str) -> Column:
    return expr(_term(intake))


def hybrid_intake(intake: str) -> Column:
    """'Fall,2025'; 'Others' when intake is NULL."""
    return expr(f"coalesce(concat({_term(intake)}, ',', date_format({intake}, 'yyyy')), 'Others')")


def intake_term_year(intake: str) -> Column:
    """'Fall,2025'; NULL when intake is NULL."""
    return expr(f"concat({_term(intake)}, ',', date_format({intake}, 'yyyy'))")


def short_intake(intake: str) -> Column:
    """"Fall'25"; 'Others' when intake is NULL."""
    return expr(f"coalesce(concat({_term(intake)}, '\\'', date_format({intake}, 'yy')), 'Others')")


def live_intake(intake: str) -> Column:
    """'Spring 2026'; NULL when intake is NULL."""
    return expr(f"concat({_term(intake)}, ' ', date_format({intake}, 'yyyy'))")


def intake_text(intake: str) -> Column:
    """'09-2025'; NULL when intake is NULL."""
    return expr(f"date_format({intake}, 'MM-yyyy')")


def passport_label(has_passport: str, passport_status: str) -> Column:
    hp, ps = has_passport, passport_status
    return expr(case([
        (f"{hp} IS NULL", "'-'"),
        (f"{hp} = 0 AND ({ps} ILIKE 'Applied' OR {ps} IS NULL OR {ps} = '')", "'Yes_Applied'"),
        (f"{hp} = 0 AND {ps} ILIKE 'Not Applied'", "'No_Not Applied'"),
        (f"{hp} = 1", "'Has_Passport'"),
    ], ps))


def yes_no(flag: str) -> Column:
    """1 -> 'Yes', 0 -> 'No', anything else a single space."""
    return expr(case([(f"{flag} = 1", "'Yes'"), (f"{flag} = 0", "'No'")], "' '"))


def nationality_class(nationality: str) -> Column:
    n = nationality
    return expr(case([(f"{n} = 'indian'", "'indian'"), (f"{n} IS NULL OR {n} = ''", "'Null'")], "'Non-Indian'"))


def walk_in(walkin_at: str) -> Column:
    return expr(f"CASE WHEN {walkin_at} IS NOT NULL THEN 'Walkin' ELSE 'Remaining' END")


def lead_category(utm_source: str, utm_medium: str, is_bd: str) -> Column:
    """is_bd: a boolean (or NULL) SQL expression."""
    src, med = utm_source, utm_medium
    return expr(case([
        (f"lower({src}) = 'referral' AND {med} = 'crm'", "'Agent_Referral'"),
        (f"lower({src}) = 'referral' AND {med} IS NOT NULL AND {med} <> 'crm'", "'Student_Referral'"),
        (f"coalesce({is_bd}, false) OR {src} IN ({in_list(BD_SOURCES)})", "'BD_Lead'"),
    ], "'Remaining'"))


def paid_medium(utm_medium: str) -> Column:
    return expr(f"CASE WHEN {utm_medium} IN ({in_list(PAID_MEDIUMS)}) THEN 'Paid' ELSE 'Unpaid' END")


def utm_label(utm_source: str, utm_medium: str) -> Column:
    s, m = utm_source, utm_medium
    return expr(f"CASE WHEN {s} = 'google' AND {m} = 'cpc' THEN concat({s}, '-', {m}) ELSE {s} END")


def utm_pair(utm_source: str, utm_medium: str) -> Column:
    return expr(f"concat({utm_source}, '-', {utm_medium})")


def lead_source_sql(utm_source: str) -> str:
    up = f"upper({utm_source})"
    return case([(f"{up} = 'PARTNER'", "'Partner Lead'"),
                 (f"{up} IN ({in_list(CROSS_SALES_SOURCES)})", "'Cross_Sales'")], "'Digital_Marketing'")


def lead_source(utm_source: str) -> Column:
    return expr(lead_source_sql(utm_source))


def score_bucket(score: str) -> Column:
    """'0', '1-10', '11-20', ... '81-90', '91-100'; 'undi' for NULL or negative."""
    s = score
    branches = [(f"{s} = 0", "'0'")]
    branches += [(f"{s} > {lo} AND {s} <= {lo + 10}", q(f"{lo + 1}-{lo + 10}")) for lo in range(0, 90, 10)]
    branches.append((f"{s} > 90", "'91-100'"))
    return expr(case(branches, "'undi'"))


def ladder(days: str, steps, over: str) -> Column:
    branches = [(f"{days} < 0", q(INVALID_AGEING))]
    branches += [(f"{days} BETWEEN {lo} AND {hi}", q(label)) for lo, hi, label in steps]
    return expr(case(branches, q(over)))


def ageing_bucket(days: str) -> Column:
    return ladder(days, AGEING_BUCKETS, AGEING_OVER)


def ageing_bucket_ql(days: str) -> Column:
    return ladder(days, AGEING_QL_BUCKETS, AGEING_QL_OVER)


def presales_channel(utm_source: str, utm_campaign: str) -> Column:
    s = f"lower(trim(BOTH ' \\t\\n\\r\\f' || char(11) FROM {utm_source}))"
    raw = case([(f"{s} IS NULL OR {s} = ''", "'others'"),
                (f"{s} = 'google'",
                 f"CASE WHEN coalesce(contains({utm_campaign}, 'src-'), false) THEN 'google-search' "
                 f"ELSE 'google-others' END")], s)
    return expr(f"CASE WHEN ({raw}) IN ({in_list(CHANNELS)}) THEN ({raw}) ELSE 'others' END")


def channel_rank(channel: str) -> Column:
    return expr(f"CAST(array_position(array({in_list(CHANNELS)}), {channel}) AS INT)")


def is_lost_flag(status: str) -> Column:
    return expr(f"CASE WHEN {status} = 'LOST' THEN 1 ELSE 0 END")


def assignee_class(associate_id: str, outsourced_id: int) -> Column:
    a = associate_id
    return expr(case([(f"{a} = {outsourced_id}", "'Squadstack'"), (f"{a} IS NOT NULL", "'LQT'")], "'Counsellor'"))


def inclusion_flag_sql(associate_id: str, country: str, lost_reason: str, excluded_associate_id: int) -> str:
    """0 when any exclusion holds (a NULL test counts as not holding), else 1."""
    return (f"CASE WHEN coalesce({associate_id} = {excluded_associate_id}, false) "
            f"OR coalesce(lower({country}) = 'india', false) "
            f"OR coalesce(lower({lost_reason}) = 'not an indian lead', false) THEN 0 ELSE 1 END")


def inclusion_flag(associate_id: str, country: str, lost_reason: str, excluded_associate_id: int) -> Column:
    return expr(inclusion_flag_sql(associate_id, country, lost_reason, excluded_associate_id))
