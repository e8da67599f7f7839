"""Small builders for the wide reference SQL used by the tests."""

from __future__ import annotations


def quoted(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def first_time_columns(sets: dict[str, list[str]], ts: str, cond: str = "TRUE",
                       name=lambda n: n) -> str:
    return ",\n  ".join(
        f"min(CASE WHEN status IN ({quoted(v)}) AND {cond} THEN {ts} END) AS {name(k)}"
        for k, v in sets.items())
