"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<query>.sql`` file beside the job modules reads the source tables as
views named after them; ``{name}`` stands for the statement of another file.
The tests run these statements and compare the rows
with the Spark jobs.  They are written in a different formulation from the jobs
(correlated subqueries, LIKE membership, self-joins) so that they also check
the rewrites the jobs rely on.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda used: f"({reference_sql(used[1])})", text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
