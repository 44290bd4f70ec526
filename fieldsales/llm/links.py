"""Connected components of a table of links, with each round's links in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldsales.operators import components as general
from fieldsales.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``a`` or ``b``: columns ``id``, ``component``."""
    return general.components(links, keep=lambda df: saved(df, "links"))
