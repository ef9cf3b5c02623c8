"""The jobs: silver tables, marts, reports, analytics, ingest and refresh runs.

Queries whose result SQL can state keep that SQL in a ``.sql`` file beside
the module, named for what it computes, written over the raw source tables
(``src_*``, ``load_audit``, ``load_manifest``). A file may build on other
such files by naming them in a ``-- uses:`` line; ``reference_sql(name)``
returns the statement with those inlined as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns (DuckDB dialect)."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _text(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
