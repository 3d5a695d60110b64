"""Reference SQL, for DuckDB over the landed tables registered as views under
their own names, stating what some queries return. The queries are kept as
``.sql`` files beside the modules that compute them and are used to test the
Spark plans against an independent engine."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "sources" / "sql", _HERE / "operators" / "sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
