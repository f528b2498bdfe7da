"""Partition long series into similarly sized time slices that overlap by an exact number of rows.

A long series is first bucketed into *cells*: short time ranges whose rows are counted.
Oversized cells, such as those covering a burst of activity, are split again, so rows need not
be evenly spaced. The counts then determine each cell's row offset in its series, the slice
that owns it, and the adjacent slices that need a copy to complete their window frames.

Counting reads only the key and time columns, and is partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from barwright.operators.keyed import pin_and_check_broadcastable
from barwright.session import get_max_group_rows
from barwright.workspace import materialize_with_metrics, materialize

SLICE = "_slice"
IS_OVERLAP = "_borrowed"

# Slice size grows to stay within this count, which bounds the broadcast per-slice tables.
_MAX_SLICES = 50_000
_CELLS_PER_SLICE = 16
_CELL = "_cell"
_WHOLE_SERIES_CELL = -(2**63)


def slice_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    lookahead: int,
    materialize_input: bool,
) -> DataFrame | None:
    """Add the ``SLICE`` and ``IS_OVERLAP`` columns, or return None if no series needs slicing.

    Every row appears once in the slice that owns it; ``SLICE`` is null for a short series. The row
    is also copied, flagged as overlap, to each slice that needs it among its ``lookback`` preceding
    or ``lookahead`` following rows. Slicing takes several passes, so set ``materialize_input`` if
    ``df`` is expensive to recompute.
    """
    spark = df.sparkSession
    is_timestamp = isinstance(df.schema[time_col].dataType, TimestampType)
    numeric_time = unix_micros(time_col) if is_timestamp else col(time_col)
    cell_key = [*keys, _CELL]

    splittable_rows = when(col("_from") < col("_to"), col("_rows")).otherwise(0)
    size_aggs = {
        "all": F.sum("_rows"),
        "largest": coalesce(F.max(splittable_rows), lit(0)),
    }

    df = df.withColumn(_CELL, lit(_WHOLE_SERIES_CELL))
    long_series = _compute_cell_stats(df, cell_key, numeric_time).where(
        col("_rows") > get_max_group_rows(spark)
    )
    cells, metrics = materialize_with_metrics(long_series, **size_aggs)
    # A slice can exceed its target size by one cell, and a cell can be as large as that target.
    slice_size = max(
        get_max_group_rows(spark) // 2, (metrics["all"] or 0) // _MAX_SLICES + 1
    )
    if metrics["largest"] <= slice_size:
        return None

    df = materialize(df) if materialize_input else df
    while metrics["largest"] > slice_size:
        df = _split_oversized_cells(
            df,
            cells.where(splittable_rows > slice_size),
            cell_key,
            numeric_time,
            slice_size,
        )
        split_df = df.where(col(_CELL) != _WHOLE_SERIES_CELL)
        cells, metrics = materialize_with_metrics(
            _compute_cell_stats(split_df, cell_key, numeric_time), **size_aggs
        )

    # No cell is large, so the shuffle join used above the broadcast limit is not skewed.
    assignments, can_broadcast = pin_and_check_broadcastable(
        _assign_cells_to_slices(cells, keys, slice_size, lookback, lookahead)
    )
    sliced_df = df.join(
        broadcast(assignments) if can_broadcast else assignments, cell_key, "left"
    )
    return sliced_df.drop(_CELL).fillna({IS_OVERLAP: False})


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _compute_cell_stats(
    df: DataFrame, cell_key: list[str], numeric_time: Column
) -> DataFrame:
    return df.groupBy(cell_key).agg(
        count("*").alias("_rows"),
        F.min(numeric_time).alias("_from"),
        F.max(numeric_time).alias("_to"),
    )


def _split_oversized_cells(
    df: DataFrame,
    oversized_cells: DataFrame,
    cell_key: list[str],
    numeric_time: Column,
    slice_size: int,
) -> DataFrame:
    """Reassign rows in oversized cells to smaller cells, each identified by its start time."""
    num_splits = col("_rows") / slice_size * _CELLS_PER_SLICE
    width = ceil((col("_to") - col("_from") + 1) / num_splits)
    # Safe to broadcast: fewer than _MAX_SLICES cells can have more than ``slice_size`` rows.
    split_specs = broadcast(
        oversized_cells.select(*cell_key, "_from", width.alias("_width"))
    )
    cell_start = numeric_time - pmod(numeric_time - col("_from"), col("_width"))
    return (
        df.join(split_specs, cell_key, "left")
        .withColumn(_CELL, coalesce(cell_start, _CELL))
        .drop("_from", "_width")
    )


def _assign_cells_to_slices(
    cells: DataFrame,
    keys: Sequence[str],
    slice_size: int,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Map each cell to its owning slice and to the slices that need its rows as overlap."""
    series_window = Window.partitionBy(*keys)
    cell_offsets = (
        cells.withColumn("_end", F.sum("_rows").over(series_window.orderBy(_CELL)))
        .withColumn("_start", col("_end") - col("_rows"))
        .withColumn("_owner", _integer_divide(col("_start"), lit(slice_size)))
    )
    # Target slices range from the owner of the row ``lookahead`` rows before the cell's first row
    # to the last slice that can start within ``lookback`` rows of the cell's end.
    preceding_window = series_window.orderBy("_start").rangeBetween(
        Window.unboundedPreceding, -lookahead
    )
    first_slice = coalesce(F.max("_owner").over(preceding_window), lit(0))
    last_slice = (
        _integer_divide(col("_end") + (lookback - 1), lit(slice_size))
        if lookback
        else col("_owner")
    )
    return (
        cell_offsets.withColumn("_first", first_slice)
        .withColumn(SLICE, explode(sequence("_first", last_slice)))
        .select(*keys, _CELL, SLICE, (col(SLICE) != col("_owner")).alias(IS_OVERLAP))
    )
