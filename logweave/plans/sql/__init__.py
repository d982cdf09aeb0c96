"""DuckDB formulations of the jobs, used as independent checks.

Each ``<name>.sql`` computes what the job of the same name returns, over the
landing tables registered as views under their own names. ``{name}``
placeholders are replaced by the SQL of that file, so a query can build on
the shared parsed and clean line sets.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def oracle(name: str) -> str:
    """The SQL text of ``name`` with shared parts substituted."""
    text = _raw(name)
    return _PLACEHOLDER.sub(lambda m: "(" + oracle(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all SQL files that are complete queries (not shared parts)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[:-4])
    return sorted(names)
