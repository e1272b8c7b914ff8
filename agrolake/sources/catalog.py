"""SQL access: layer schemas and external tables over the lakehouse folders.

Tables are declared over locations the jobs wrote (``USING ... LOCATION``),
so the catalog never owns or moves data and works the same on any
metastore. Values reach SQL as bound parameters, never spliced into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "processrunlogs")


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly (quotes, backslashes, control chars)."""
    out = []
    for ch in value:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 32:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def create_layers(spark: SparkSession, prefix: str = "") -> None:
    """One schema per layer (``bronze``, ``silver``, ``gold``, ``processrunlogs``)."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer}")


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, ddl: str | None = None) -> DataFrame:
    """Declare (or keep) a table over files it does not own; returns the table."""
    cols = f"({ddl}) " if ddl else ""
    opts = ""
    if options:
        opts = ("OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}"
                                        for k, v in options.items()) + ") ")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols}USING {fmt} {opts}"
              f"LOCATION {sql_string(path)}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        # Partitions written since the last call become visible.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def table_as_select(spark: SparkSession, name: str, path: str, query: str,
                    args: dict | None = None) -> DataFrame:
    """Materialize a query as a Parquet table at ``path`` (CREATE TABLE AS SELECT)."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' AS {query}", args=args)
    return spark.table(name)


def register_lakehouse(spark: SparkSession, lake, prefix: str = "") -> list[str]:
    """Expose the folders of a ``Lakehouse`` run as tables of the layer schemas."""
    from agrolake.sources import tables
    from agrolake.sources.versions import VersionedTable

    create_layers(spark, prefix)
    wanted = {
        f"{prefix}processrunlogs.run_log": lake.log,
        f"{prefix}silver.prices": lake.silver,
        f"{prefix}gold.fact_prices": lake.fact,
        f"{prefix}gold.dim_date": VersionedTable(spark, lake.date_dim).folder(),
        **{f"{prefix}gold.dim_{d}": lake.dim_path(d)
           for d in ("state", "market", "variety", "product")},
    }
    made = []
    for name, path in wanted.items():
        if path and tables.path_exists(spark, path):
            external_table(spark, name, path)
            made.append(name)
    return made
