"""Ad hoc SQL over the marketplace tables.

The caller's SQL runs with positional ``?`` parameters against temporary
views named after the tables, so Catalyst plans it like any other job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..sources.schemas import STORED
from ..sources.tables import Tables


def run_sql(t: Tables, sql: str, args: Sequence | None = None, one: bool = False) -> DataFrame:
    """Run ``sql`` with positional parameters; ``one`` keeps only the first row."""
    for name in STORED:
        t[name].createOrReplaceTempView(name)
    df = t.spark.sql(sql, args=list(args) if args else None)
    return df.limit(1) if one else df
