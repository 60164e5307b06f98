"""Reference SQL statements of the core stage tables, for checking the Spark jobs.

The statements are plain SQL over views named like the extracts.  The
cohort statement stands alone; the others extend it as a common table
expression named ``cohort``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def surgical_cohort_sql() -> str:
    return _strip_comments(_read("surgical_cohort.sql"))


def _on_cohort(name: str) -> str:
    return "WITH cohort AS (\n" + surgical_cohort_sql() + "\n)\n" + _strip_comments(_read(name))


def composite_endpoint_sql() -> str:
    return _on_cohort("composite_endpoint.sql")


def medication_flags_sql() -> str:
    return _on_cohort("medication_flags.sql")


def statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "build_surgical_cohort": surgical_cohort_sql(),
        "composite_endpoint": composite_endpoint_sql(),
        "medication_exposure_flags": medication_flags_sql(),
    }
