"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes, over the source tables registered as views
under their own names, the rows the Spark job of the same name must return. The
statements are written for DuckDB and serve as independent checks of the jobs. Where a
job builds on another one, its statement names that one in braces: ``FROM {demand_lines} d``.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w+)\}", lambda used: f"(\n{load(used[1])}\n)", text)
