"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file reads the raw tables as views named after them and
computes the same rows as job ``NAME`` by a different, direct route.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every job with reference SQL.

    ``NAME.sql.part`` files hold common table expressions that several queries
    share, spliced in where a query says ``{NAME}``: ``incident_ctes`` (incidents
    resolved from both feeds, tract areas and populations), ``request_ctes``
    (advice requests located in tracts and the published forecast; needs
    ``incident_ctes`` before it) and ``visit_ctes`` (visit days and hourly means;
    needs ``request_ctes``).
    """
    parts = {p.name[: -len(".sql.part")]: p.read_text().strip() for p in SQL_DIR.glob("*.sql.part")}

    def splice(text: str) -> str:
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        return text
    return {p.stem: splice(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
