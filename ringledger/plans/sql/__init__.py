"""Plain SQL statements (DuckDB dialect) that state what some queries return.

Each ``<query>.sql`` file computes one query's result over the tables registered as views under
their own names; the tests run them with DuckDB and compare with the Spark jobs. A file whose
first line is ``-- uses: <fragment>`` is prefixed with the common table expressions of
``<fragment>.sql`` (fragments start with an underscore and are not queries themselves).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def compose(text: str) -> str:
    """Expand a ``-- uses:`` header into the named fragments' common table expressions."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    fragments = [name.strip() for name in first[len("-- uses:"):].split(",")]
    ctes = ",\n".join((_HERE / f"{name}.sql").read_text().strip() for name in fragments)
    body = rest.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def statement(name: str) -> str:
    return compose((_HERE / f"{name}.sql").read_text())


def statements() -> dict[str, str]:
    """Query name -> SQL text, one per query ``.sql`` file beside this module."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
