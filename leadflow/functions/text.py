"""Text rules: call durations, HTML notes, contact match keys, timestamp text.

Rules are Spark SQL text over column names (see `sqltext`).
"""

from __future__ import annotations

from pyspark.sql import Column

from leadflow.functions.sqltext import expr, q

# Whole-text HH:MM:SS with two digits each (`\z` is the true end of input).
HMS_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Services whose own connected status carries the talk time, per service rule.
CONNECTED_STATUS = {
    "OZONETEL": "COMPLETED",
    "CALL_LOGGER": "COMPLETED",
    "KNOWLARITY": "Connected",
    "SALES_TRAIL": "ANSWERED",
}


def hms_seconds_sql(c: str) -> str:
    """'HH:MM:SS' -> seconds (bigint); caller checks the form first."""
    return " + ".join(f"CAST(split_part({c}, ':', {i}) AS BIGINT) * {m}" for i, m in ((1, 3600), (2, 60), (3, 1)))


def is_connected_call_sql(service: str = "service", status: str = "status") -> str:
    """The call reached its service's own connected status (exact, case-sensitive)."""
    conds = " OR ".join(f"({service} = {q(s)} AND {status} = {q(ok)})" for s, ok in CONNECTED_STATUS.items())
    return f"coalesce({conds}, false)"


def is_connected_call(service: str = "service", status: str = "status") -> Column:
    return expr(is_connected_call_sql(service, status))


def call_seconds_sql(service: str = "service", status: str = "status", call_duration: str = "call_duration",
                     duration: str = "duration") -> str:
    pat = q(HMS_PATTERN)
    return (f"CASE WHEN {service} IN ('OZONETEL', 'CALL_LOGGER') AND {status} = 'COMPLETED' "
            f"AND {call_duration} RLIKE {pat} THEN {hms_seconds_sql(call_duration)} "
            f"WHEN {service} = 'KNOWLARITY' AND {status} = 'Connected' AND {duration} RLIKE {pat} "
            f"THEN {hms_seconds_sql(duration)} "
            f"WHEN {service} = 'SALES_TRAIL' AND {status} = 'ANSWERED' "
            f"AND translate({duration}, '0123456789', '') = '' THEN try_cast({duration} AS BIGINT) END")


def call_seconds(service: str = "service", status: str = "status", call_duration: str = "call_duration",
                 duration: str = "duration") -> Column:
    """Talk seconds under the per-service rule; NULL when the rule gives none.

    OZONETEL / CALL_LOGGER + 'COMPLETED' + call_duration HH:MM:SS;
    KNOWLARITY + 'Connected' + duration HH:MM:SS; SALES_TRAIL + 'ANSWERED' +
    duration as integer text. Case-sensitive, nothing trimmed.
    """
    return expr(call_seconds_sql(service, status, call_duration, duration))


def html_to_text_sql(c: str) -> str:
    t = c
    for old, new in (("</p>", "\n"), ("</div>", "\n"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        t = f"replace({t}, {q(old)}, {q(new)})"
    return f"trim(regexp_replace({t}, '<[^>]+>', ''))"


def html_to_text(c: str) -> Column:
    """Notes HTML fragment -> plain text.

    In this order: '</p>' and '</div>' become a newline; '&lt;', '&gt;',
    '&amp;' are decoded; every '<...>' group is removed (decoded ones too);
    leading and trailing spaces (U+0020 only) are trimmed.
    """
    return expr(html_to_text_sql(c))


def phone_key_sql(c: str) -> str:
    return f"coalesce(regexp_replace(right({c}, 10), '[^0-9]', ''), '')"


def phone_key(c: str) -> Column:
    """Last 10 characters, then digits only; NULL -> ''."""
    return expr(phone_key_sql(c))


def email_key_sql(c: str) -> str:
    return f"coalesce(lower({c}), '')"


def email_key(c: str) -> Column:
    """Lower-case, untrimmed; NULL -> ''."""
    return expr(email_key_sql(c))


def iso_local_text(c: str) -> Column:
    """'YYYY-MM-DD HH:MM:SS Asia/Calcutta' -> 'YYYY-MM-DDTHH:MM:SS+05:30'."""
    pat = q(r"(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})")
    return expr(f"replace(regexp_replace({c}, {pat}, '$1T$2'), ' Asia/Calcutta', '+05:30')")
