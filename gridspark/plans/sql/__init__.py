"""DuckDB statements that state what the jobs return, used as test references.

Each ``.sql`` file is a SELECT over the landed tables registered as views under
their names; ``{demand_ingest}`` and similar placeholders stand for shared
sub-queries defined in ``_shared``.  ``load(name)`` returns the expanded text.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def load(name: str) -> str:
    """The statement for ``name`` with its shared sub-queries expanded.

    ``{x}`` stands for the statement ``_x.sql`` (a shared part) or ``x.sql``.
    """
    def expand(match):
        key = match.group(1)
        part = "_" + key if os.path.exists(os.path.join(_HERE, f"_{key}.sql")) else key
        return "(" + load_part(part) + ")"

    def load_part(part: str) -> str:
        return _PLACEHOLDER.sub(expand, _read(part))

    return load_part(name)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
