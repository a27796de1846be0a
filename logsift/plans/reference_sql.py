"""Reference SQL (DuckDB) stating what each query returns, as an independent check.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and runs after
the shared steps in ``sql/_prelude.sql``, over views named after the landed
tables (access_lines, log_files, keyword_lists, earlier_counts).  Queries whose
result is an estimate, a model or an error have no entry.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    prelude = (SQL_DIR / "_prelude.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = f"WITH {prelude}\n{path.read_text()}"
    return out


QUERIES: dict[str, str] = _load()
