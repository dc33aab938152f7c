"""DuckDB SQL stating what the named jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over the input tables registered as views under their own names.  A file
may embed another file as a subquery with ``{other_name}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z_]+)\}")

# Files that are building blocks of other statements, not job results.
PARTS = {"stops", "checkpoint_lines", "checkpoint_dimension", "classified_messages", "watermark_kept_passes"}


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text().strip()
    return _REF.sub(lambda m: statement(m.group(1)), text)


def result_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    return {n: statement(n) for n in names if n not in PARTS}
