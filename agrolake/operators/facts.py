"""Fact load: swap natural keys for dimension keys.

Every lookup is a left join, so a row whose value is NULL or unknown keeps
a NULL key and is never dropped. Dimensions are read from their stored tables,
whose sizes Spark knows: it broadcasts the small ones and shuffles on the key of
others, where adaptive execution splits a hot market's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(facts: DataFrame, dim: DataFrame, keys: list[str], key_col: str) -> DataFrame:
    """Left join one dimension key onto ``facts`` by exact natural key."""
    return facts.join(dim.select(*keys, key_col), keys, "left")


def fact_rows(typed: DataFrame, dims: dict[str, tuple[DataFrame, list[str], str]],
              measures: list[str]) -> DataFrame:
    """Typed price rows with natural keys replaced by the dimensions' keys.

    ``dims`` maps a name to ``(dimension, natural key columns, key column)``.
    """
    out = typed
    for dim, keys, key_col in dims.values():
        out = lookup(out, dim, keys, key_col)
    key_cols = [key_col for _, _, key_col in dims.values()]
    return out.select(*key_cols, "row_id", *measures, *[c for c in out.columns
                                                       if c not in key_cols and c not in
                                                       ("row_id", *measures)])
