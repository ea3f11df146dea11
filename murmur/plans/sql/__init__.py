"""Reference SQL (DuckDB dialect) stating what several batch jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name over the same
tables registered as views (``feed_messages``, ``lexicon_terms``, ...). Shared steps live
in ``_<step>.sql`` fragments and are pulled in with ``{{step}}``. The tests run these
statements with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def statement(job: str) -> str:
    """The complete DuckDB statement for ``job``, fragments expanded."""
    text = _read(f"{job}.sql")
    while True:
        expanded = _INCLUDE.sub(lambda m: _read(f"_{m.group(1)}.sql").strip(), text)
        if expanded == text:
            return text.strip()
        text = expanded


def jobs() -> list[str]:
    """Names of the jobs that have a reference statement."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not n.startswith("_"))
