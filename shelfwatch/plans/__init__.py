"""Queries and jobs: functions of a Spark session and the folder of the tables."""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside these modules: DuckDB SQL stating what a query returns.

    ``{other}`` in the text stands for the statement of ``other.sql``, so a
    report over scores can build on the statement of the scores.
    """
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as handle:
        text = handle.read()
    for other in re.findall(r"\{([a-z_]+)\}", text):
        text = text.replace("{" + other + "}", "(" + reference_sql(other) + "\n)")
    return text
