"""Dimensions: insert-only members, the calendar, and slowly changing history.

Names are compared exactly (case, spaces and Unicode as given) and NULL is
never a member. Keys continue from the current maximum in code-point order
of the natural key, and audit times come from one injected clock per run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.calendar import date_key
from agrolake.functions.parsing import timestamp_literal
from agrolake.operators.keys import assign_dense_keys, max_key

INSERTED = "lakehouse_inserted_date"
UPDATED = "lakehouse_updated_date"


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def new_members(batch: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL natural keys of ``batch`` that ``dim`` lacks."""
    members = batch.select(*keys).where(_not_null(keys)).distinct()
    return members.join(dim.select(*keys), keys, "left_anti")


def load_dimension(batch: DataFrame, dim: DataFrame, keys: list[str], id_col: str,
                   now: datetime) -> DataFrame:
    """The members to append: new natural keys, numbered after the current maximum."""
    fresh = new_members(batch, dim, keys)
    keyed = assign_dense_keys(fresh, keys, id_col, offset=max_key(dim, id_col))
    ts = timestamp_literal(now)
    return keyed.select(*keys, id_col, ts.alias(INSERTED), ts.alias(UPDATED))


def date_dimension(spark, start: date, end: date, now: datetime) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed yyyyMMdd."""
    ts = timestamp_literal(now)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
        .alias("calendar_date"))
    return days.select("calendar_date", date_key(F.col("calendar_date")).alias("date_id"),
                       ts.alias(INSERTED), ts.alias(UPDATED))


def batch_attribute(rows: DataFrame, name_col: str, attr_col: str, batch_col: str) -> DataFrame:
    """Per batch and non-NULL name: the attribute carried by most rows.

    Ties go to the smallest value in code-point order; NULL only when every
    row of the name has a NULL attribute. Counting is a partial aggregate,
    so a name with a huge share of the rows costs one small row per batch.
    """
    counts = (rows.where(F.col(name_col).isNotNull())
              .groupBy(batch_col, name_col, attr_col).agg(F.count(F.lit(1)).alias("n")))
    pick = F.min_by(attr_col, F.struct(F.col(attr_col).isNull(), -F.col("n"), F.col(attr_col)))
    return counts.groupBy(batch_col, name_col).agg(pick.alias(attr_col))


def _changes(per_batch: DataFrame, name_col: str, attr_col: str, batch_col: str,
             stored: DataFrame | None) -> DataFrame:
    """The batches' rows behind the stored ones, marking where a name is new or its attribute changes.

    Stored rows have no batch, so they come first; ``__stored`` holds them whole.
    """
    rows = per_batch.select(name_col, attr_col, batch_col)
    if stored is None:
        rows = rows.withColumn("__stored", F.lit(None))
    else:
        rows = rows.unionByName(stored.select(
            name_col, attr_col, F.struct(*stored.columns).alias("__stored")), allowMissingColumns=True)
    w = Window.partitionBy(name_col).orderBy(F.col(batch_col).asc_nulls_first())
    prev = F.lag(F.struct(F.col(attr_col).alias("a")), 1).over(w)
    return rows.withColumn("__changed", F.col(batch_col).isNotNull() & (
        prev.isNull() | ~prev.getField("a").eqNullSafe(F.col(attr_col))))


def scd_type1_history(per_batch: DataFrame, name_col: str, attr_col: str, id_col: str,
                      batch_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Type 1 dimension after applying every batch in order, computed at once.

    Each name keeps the key and inserted time of its first batch, takes the
    attribute of its last batch, and its updated time is the last batch in
    which the attribute changed. Keys number names by first batch, then name,
    after those of the ``stored`` dimension that the batches are applied to.
    """
    marked = _changes(per_batch, name_col, attr_col, batch_col, stored)
    per_name = marked.groupBy(name_col).agg(
        F.min(batch_col).alias(INSERTED),
        F.max(F.struct(batch_col, attr_col))[attr_col].alias(attr_col),
        F.max(F.when(F.col("__changed"), F.col(batch_col))).alias(UPDATED),
        F.max("__stored").alias("__stored"))
    fresh = per_name.where("__stored IS NULL")
    keyed = assign_dense_keys(fresh, [INSERTED, name_col], id_col, offset=max_key(stored, id_col) if stored is not None else 0)
    columns = [name_col, attr_col, id_col, INSERTED, UPDATED]
    if stored is None:
        return keyed.select(columns)
    old = F.col("__stored")
    return keyed.select(columns).union(per_name.where("__stored IS NOT NULL").select(
        name_col, attr_col, old[id_col], old[INSERTED], F.coalesce(F.col(UPDATED), old[UPDATED])))


def scd_type2_history(per_batch: DataFrame, name_col: str, attr_col: str, id_col: str,
                      batch_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Type 2 dimension after applying every batch in order, computed at once.

    A version opens at a name's first batch and at each batch whose attribute
    differs from the previous one (NULL is a value); it ends where the next
    opens. Keys number versions by start, then name, with no gaps, after those of
    the ``stored`` dimension that the batches are applied to. Of that only the open versions
    are compared; closed ones stay as they are.
    """
    open_rows = stored.where("end_date IS NULL") if stored is not None else None
    marked = _changes(per_batch, name_col, attr_col, batch_col, open_rows).where("__changed OR __stored IS NOT NULL")
    w = Window.partitionBy(name_col).orderBy(F.col(batch_col).asc_nulls_first())
    versions = marked.select(name_col, attr_col, F.col(batch_col).alias("start_date"),
                             F.lead(batch_col).over(w).alias("end_date"), "__stored")
    keyed = assign_dense_keys(versions.where("__stored IS NULL").drop("__stored"), ["start_date", name_col], id_col,
                              offset=max_key(stored, id_col) if stored is not None else 0)
    fresh = keyed.select(name_col, attr_col, id_col, "start_date", "end_date",
                         F.col("start_date").alias(INSERTED),
                         F.coalesce("end_date", "start_date").alias(UPDATED))
    if stored is None:
        return fresh
    old = F.col("__stored")
    compared = versions.where("__stored IS NOT NULL").select(
        name_col, attr_col, old[id_col], old["start_date"], "end_date", old[INSERTED], F.coalesce(F.col("end_date"), old[UPDATED]))
    return fresh.union(compared).union(stored.where("end_date IS NOT NULL").select(fresh.columns))


def detect_changes(batch: DataFrame, current: DataFrame, name_col: str,
                   attr_col: str) -> DataFrame:
    """Labels batch members ``New`` or ``Changed``; unchanged ones are dropped."""
    cur = current.select(name_col, F.col(attr_col).alias("__old"), F.lit(True).alias("__has"))
    joined = batch.join(cur, name_col, "left")
    status = (F.when(F.col("__has").isNull(), F.lit("New"))
              .when(~F.col(attr_col).eqNullSafe(F.col("__old")), F.lit("Changed")))
    return (joined.withColumn("change", status).where(F.col("change").isNotNull())
            .drop("__old", "__has"))


def scd_type1_merge(dim: DataFrame, batch: DataFrame, name_col: str, attr_col: str,
                    id_col: str, now: datetime) -> DataFrame:
    """One batch (one row per name) merged into a type 1 dimension."""
    ts = timestamp_literal(now)
    changes = detect_changes(batch, dim, name_col, attr_col)
    changed = changes.where(F.col("change") == "Changed").select(
        name_col, F.col(attr_col).alias("__new"))
    flagged = dim.join(changed.withColumn("__hit", F.lit(True)), name_col, "left")
    updated = flagged.select(
        name_col,
        F.when(F.col("__hit"), F.col("__new")).otherwise(F.col(attr_col)).alias(attr_col),
        id_col, INSERTED,
        F.when(F.col("__hit"), ts).otherwise(F.col(UPDATED)).alias(UPDATED))
    fresh = changes.where(F.col("change") == "New").select(name_col, attr_col)
    keyed = assign_dense_keys(fresh, [name_col], id_col, offset=max_key(dim, id_col))
    added = keyed.select(name_col, attr_col, id_col, ts.alias(INSERTED), ts.alias(UPDATED))
    return updated.unionByName(added)


def scd_type2_merge(dim: DataFrame, batch: DataFrame, name_col: str, attr_col: str,
                    id_col: str, now: datetime) -> DataFrame:
    """One batch (one row per name) merged into a type 2 dimension.

    Only open versions (``end_date`` NULL) are compared, so a closed version
    never looks like a change; each changed name's open version is closed at
    ``now`` and a new one opened with a fresh key.
    """
    ts = timestamp_literal(now)
    open_rows = dim.where(F.col("end_date").isNull())
    changes = detect_changes(batch, open_rows, name_col, attr_col)
    closing = changes.where(F.col("change") == "Changed").select(
        name_col, F.lit(True).alias("__close"))
    marked = dim.join(closing, name_col, "left")
    close_now = F.coalesce(F.col("__close"), F.lit(False)) & F.col("end_date").isNull()
    kept = marked.select(
        name_col, attr_col, id_col, "start_date",
        F.when(close_now, ts).otherwise(F.col("end_date")).alias("end_date"),
        INSERTED,
        F.when(close_now, ts).otherwise(F.col(UPDATED)).alias(UPDATED))
    keyed = assign_dense_keys(changes.select(name_col, attr_col), [name_col], id_col,
                              offset=max_key(dim, id_col))
    opened = keyed.select(name_col, attr_col, id_col, ts.alias("start_date"),
                          F.lit(None).cast("timestamp").alias("end_date"),
                          ts.alias(INSERTED), ts.alias(UPDATED))
    return kept.unionByName(opened)
