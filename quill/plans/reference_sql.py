"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``<name>.sql`` file beside this module is the body of one query; it may
use the shared views of ``corpus_views.sql`` (corpus, lines, tokens, postings,
standard and compact index, lexicon, frequencies, scores). The SQL runs over the
raw tables registered as views under their own names and serves as an
independent statement of what each query returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_VIEWS = "corpus_views"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _VIEWS)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    views = "\n".join(
        line for line in (_HERE / f"{_VIEWS}.sql").read_text().splitlines() if not line.startswith("--")
    )
    lines = (_HERE / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    # A first line '-- recursive' marks a body whose own views refer to themselves.
    keyword = "WITH RECURSIVE" if lines and lines[0].strip() == "-- recursive" else "WITH"
    body = "\n".join(line for line in lines if not line.startswith("--"))
    # A body starting with ',' adds views of its own to the shared ones.
    return f"{keyword} {views}{body}" if body.startswith(",") else f"{keyword} {views}\n{body}"
