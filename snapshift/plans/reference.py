"""Reference SQL of the queries, for DuckDB over the same tables.

Each ``<name>.sql`` file beside this module states in plain SQL what the query
of that name returns; tests run it with DuckDB and compare.  A file may pull
in another by writing ``{other_name}`` on its own; shared pieces (the line
verdicts of a feed, for instance) live in files of their own.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z0-9_]+)\}")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    names = set(available())
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)) if m.group(1) in names else m.group(0), text)
