"""Lagged trailing means over panel data.

`trailing_means` adds, for each metric m and width w, the mean of m over an entity's previous
w rows, never including the current row. A NULL value takes a slot but is not averaged, and
a row with no earlier non-NULL value gets `fill`. Frames count rows, not calendar time.

Most entities are small, so one Window spec is shared by every metric and width: one exchange on
the entity key, one sort, one window node. A panel with a hot entity (one team can play a fifth of
all games) names `split_on`, the leading order columns with few values per entity, such as a date.
The entity's rows are then numbered from small counts per date and cut into chunks of fixed
length, each of which also gets the last rows of the chunk before it as history. So no task ever
holds a whole entity, and at every size the plan and the result are the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTHS = (3, 5, 8)

# Rows of one entity that one window group holds, besides its history.
CHUNK_ROWS = 50_000


def _name(template: str, metric: str, width: int) -> str:
    return template.format(metric=metric, width=width)


def _null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def trailing_means(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                   metrics: Sequence[str], widths: Sequence[int] = DEFAULT_WIDTHS,
                   template: str = "rolling_{metric}_{width}_games", fill: float | None = 0.0,
                   null_key_fill: bool = False, split_on: Sequence[str] = (),
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Append trailing means of `metrics` to `df`.

    partition_by: entity key; order_by: a total order within the entity.
    fill: value where no earlier non-NULL value exists (None keeps NULL).
    null_key_fill: rows with a NULL entity key part get `fill` instead of a grouped mean.
    split_on: leading columns of `order_by` by which large entities are cut into chunks of
    `chunk_rows`, which is at least the largest width.
    """
    groups, order = list(partition_by), list(order_by)
    rows = df
    if split_on:
        rows = _in_chunks(df, groups, order, list(split_on), chunk_rows, max(widths))
        groups, order = [*groups, "_chunk"], ["_place"]
    spec = Window.partitionBy(*groups).orderBy(*order)
    out = rows.withColumns({
        _name(template, m, w): F.avg(F.col(m).cast("double")).over(spec.rowsBetween(-w, -1))
        for m in metrics for w in widths
    })
    if split_on:
        out = out.where("NOT _history").drop("_chunk", "_place", "_history")
    names = [_name(template, m, w) for m in metrics for w in widths]
    fixes = {}
    for n in names:
        c = F.col(n)
        if null_key_fill:
            c = F.when(_null_key(partition_by), F.lit(None).cast("double")).otherwise(c)
        if fill is not None:
            c = F.coalesce(c, F.lit(float(fill)))
        fixes[n] = c
    return out.withColumns(fixes)


def placed_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                split_on: Sequence[str] = ()) -> DataFrame:
    """Rows with `_place`, their number from 0 within their entity.

    With `split_on`, the leading columns of `order_by`, rows are numbered within each of its values
    and the numbers then joined up from small counts, so no task sorts a whole entity.
    """
    group = [*keys, *split_on]
    numbered = df.withColumn("_number", F.row_number().over(
        Window.partitionBy(*group).orderBy(*order_by)))
    if not split_on:
        return numbered.select(*df.columns, (F.col("_number") - 1).alias("_place"))
    # One row per entity and date, taken from the numbered rows so that their exchange is reused.
    sizes = numbered.groupBy(*group).agg(F.max("_number").alias("_size"))
    before = Window.partitionBy(*keys).orderBy(*split_on).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
                          *[F.col(c).alias(f"_group_{i}") for i, c in enumerate(group)])
    same = F.lit(True)
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{i}"))
    return numbered.join(starts, same).select(
        *df.columns, (F.col("_start") + F.col("_number") - 1).alias("_place"))


def near_marked(df: DataFrame, marked: str, keys: Sequence[str], order_by: Sequence[str],
                back: int, ahead: int, split_on: Sequence[str] = ()) -> DataFrame:
    """Rows at most `ahead` places after or `back` places before one where `marked` is true,
    within their entity; the marked ones included."""
    placed = placed_rows(df, keys, order_by, split_on)
    around = placed.where(marked).select(
        *[F.col(c).alias(f"_near_{i}") for i, c in enumerate(keys)],
        F.explode(F.sequence(F.col("_place") - back, F.col("_place") + ahead)).alias("_near")).distinct()
    same = F.col("_place") == F.col("_near")
    for i, c in enumerate(keys):
        same = same & F.col(c).eqNullSafe(F.col(f"_near_{i}"))
    return placed.join(around, same, "left_semi").select(*df.columns)


def _in_chunks(df: DataFrame, keys: list[str], order_by: list[str], split_on: list[str],
               chunk_rows: int, history: int) -> DataFrame:
    """Rows with `_chunk` and `_place` within their entity; `_history` marks the copies of a
    chunk's last rows that the next one looks back on."""
    placed = placed_rows(df, keys, order_by, split_on)
    own = F.floor(F.col("_place") / chunk_rows)
    last = F.col("_place") % chunk_rows >= chunk_rows - history
    entry = F.struct(own.alias("_chunk"), F.lit(False).alias("_history"))
    copy = F.struct((own + 1).alias("_chunk"), F.lit(True).alias("_history"))
    return placed.select("*", F.inline(F.when(last, F.array(entry, copy)).otherwise(F.array(entry))))
