"""Reference SQL of the plans, for DuckDB over the landed tables.

Each query lives in ``sql/<name>.sql`` beside the plans and may use the
decoded feeds ``station_decoded`` and ``weather_decoded`` and the flattened
responses ``station_records`` and ``weather_hours`` as if they were tables;
:func:`reference_sql` puts their definitions in front. Those definitions
share the field-decoding expressions of ``sql/_station_fields.sql`` and
``sql/_weather_fields.sql`` (over a JSON value ``j`` and an object flag
``obj``), spliced in where ``{station_fields}`` or ``{weather_fields}`` stand.
The tests run these statements in DuckDB and compare them with the plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("station_decoded", "weather_decoded", "station_records", "weather_hours")
FRAGMENTS = {"{station_fields}": "_station_fields", "{weather_fields}": "_weather_fields"}


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for marker, fragment in FRAGMENTS.items():
        if marker in text:
            text = text.replace(marker, (SQL_DIR / f"{fragment}.sql").read_text().strip())
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED and not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """A self-contained DuckDB statement for query ``name``."""
    body = _read(name)
    used = [s for s in SHARED if f"FROM {s}" in body or f"JOIN {s}" in body]
    if not used:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in used)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
