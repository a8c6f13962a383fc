"""The jobs a team runs, each of (spark, tables_dir) -> DataFrame.

Where a job's result can be stated in SQL, a ``<job>.sql`` file beside its
module states it in DuckDB's dialect over the same tables (registered as views
under their table names); the tests compare the job with it. ``@<job>`` stands for another job's result.
"""

from __future__ import annotations

import re
from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL that states what job ``name`` returns."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda job: f"({expected_sql(job[1]).rstrip().removesuffix(';')})", text)
