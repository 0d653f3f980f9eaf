"""DuckDB statements that state what each job returns.

Each ``<query>.sql`` file is a statement over the input tables registered as
views under their table names.  Shared common-table expressions live in
``_<name>.sql`` files and are spliced in where a statement writes
``{{name}}``.  The tests run the statements beside the Spark jobs and compare
the results; they are a specification, not an execution path.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_SLOT = re.compile(r"\{\{(\w+)\}\}")


def expand(text: str) -> str:
    """Splice the shared fragments into a statement that names them as ``{{name}}``."""
    return _SLOT.sub(lambda m: expand((_HERE / f"_{m.group(1)}.sql").read_text().strip()), text)


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every statement shipped with the package."""
    return {p.stem: expand(p.read_text()) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
