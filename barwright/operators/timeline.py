"""Window calculations over keyed series that never send a long series to one task.

A window partitioned by ticker alone runs at the pace of the busiest ticker. A ``Timeline``
offers the same calculations, and partitions by (ticker, slice) when some series is long:

* bounded frames, ``lag`` and ``lead`` stay exact because slices borrow their neighbours' rows;
* running values over the whole past are computed within each slice, and completed with a
  one-row summary of the other slices.

When every series is short, it adds nothing to the plan and is an ordinary window::

    line = Timeline.of(bars, lookback=19)
    line = line.add(mean=F.avg("close").over(line.trailing(20)))
    line = line.carry(volume_so_far=total(F.col("volume")))
    line.to_frame()
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    product,
    when,
)

from barwright.operators.slicing import IS_OVERLAP, SLICE, slice_series
from barwright.workspace import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_NEXT_ROW_FRAME = (1, 1)


@dataclass(frozen=True)
class RunningAggregate:
    """A value accumulated along a series, in a way that can be put together from slices.

    ``fold`` accumulates over a window frame, and ``merge`` combines the result within a slice
    with that of the other slices. Where order matters, ``pick`` chooses a slice's value by time.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    frame: tuple[int, int] = _CUMULATIVE_FRAME

    def before(self) -> Self:
        """The same value as it stood before the current row."""
        return replace(self, frame=_PRECEDING_FRAME)

    def summary(self, time: Column) -> Column:
        """The aggregate that stands for a whole slice."""
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), time))

    def across(self, summary: Column, slices: WindowSpec) -> Column:
        """What the summaries of the other slices contribute to a slice."""
        frame = _NEXT_ROW_FRAME if self.frame == _NEXT_ROW_FRAME else _PRECEDING_FRAME
        return self.fold(summary).over(slices.rowsBetween(*frame))


def total(value: Column) -> RunningAggregate:
    """The sum of the non-null values so far."""
    return RunningAggregate(
        value, F.sum, lambda own, rest: coalesce(own + rest, own, rest)
    )


def running_product(value: Column) -> RunningAggregate:
    """The product of the non-null values so far."""
    return RunningAggregate(
        value, product, lambda own, rest: coalesce(own * rest, own, rest)
    )


def highest(value: Column) -> RunningAggregate:
    """The greatest value so far."""
    return RunningAggregate(value, F.max, greatest)


def earliest(value: Column) -> RunningAggregate:
    """The first non-null value so far."""
    return RunningAggregate(
        value, lambda v: first(v, True), lambda own, rest: coalesce(rest, own), min_by
    )


def latest(value: Column) -> RunningAggregate:
    """The last non-null value so far."""
    return RunningAggregate(value, lambda v: last(v, True), coalesce, max_by)


def next_value(value: Column) -> RunningAggregate:
    """The next row's ``value``, which must never be null; null on a series' last row."""
    return RunningAggregate(value, first, coalesce, min_by, _NEXT_ROW_FRAME)


@dataclass(frozen=True)
class Timeline:
    """Rows that are unique in ``keys`` and a non-null ``time``, ready for ordered calculations.

    Use ``Timeline.of``. The constructor is for series already known to be short.
    """

    rows: DataFrame
    keys: tuple[str, ...] = ("ticker",)
    time: str = "timestamp"
    sliced: bool = False
    lookback: float = math.inf
    lookahead: float = math.inf
    is_pinned: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = ("ticker",),
        time: str = "timestamp",
        *,
        lookback: int = 0,
        lookahead: int = 0,
        costly: bool = False,
    ) -> Self:
        """Measure the series, which runs a small job, and slice the long ones.

        ``lookback`` and ``lookahead`` are how many rows all later ``add`` steps reach together.
        ``time`` is a timestamp or a bigint column. Say that rows are ``costly`` if they come from
        a shuffle rather than straight from files.
        """
        slices = slice_series(rows, keys, time, lookback, lookahead, costly)
        sliced = slices is not None
        return cls(
            slices if sliced else rows, tuple(keys), time, sliced, lookback, lookahead
        )

    @property
    def groups(self) -> list[str]:
        """The columns that split the rows into ordered stretches small enough for one task."""
        return [*self.keys, SLICE] if self.sliced else list(self.keys)

    @property
    def borrowed(self) -> Column:
        """Whether a row is only a neighbour's copy, present to fill frames."""
        return col(IS_OVERLAP) if self.sliced else lit(False)

    @property
    def window(self) -> WindowSpec:
        """The ordered stretch in which a row stands."""
        return Window.partitionBy(*self.groups).orderBy(self.time)

    def require(self, lookback: int = 0, lookahead: int = 0) -> None:
        """Fail on any data, not only once a series grows long, if the overlap is too short.

        Frames, ``lag`` and ``lead`` check their own reach. A step that builds on another step's
        frames must call this with the sum of the two.
        """
        if lookback > self.lookback or lookahead > self.lookahead:
            raise ValueError(
                f"this step reaches {lookback} rows back and {lookahead} ahead, "
                f"but the timeline allows {self.lookback} and {self.lookahead}"
            )

    def trailing(self, count: int) -> WindowSpec:
        """The frame of the last ``count`` rows, the current one included."""
        self.require(lookback=count - 1)
        return self.window.rowsBetween(1 - count, Window.currentRow)

    def lag(self, value: Column | str, count: int = 1) -> Column:
        """``value`` on the row ``count`` places earlier."""
        self.require(lookback=count)
        return F.lag(value, count).over(self.window)

    def lead(self, value: Column | str, count: int = 1) -> Column:
        """``value`` on the row ``count`` places later."""
        self.require(lookahead=count)
        return F.lead(value, count).over(self.window)

    def add(self, **columns: Column) -> Self:
        """Add plain expressions, or ones that use ``trailing``, ``lag`` and ``lead``."""
        return self.with_rows(self.rows.withColumns(columns))

    def then(self, *steps: Callable[[Self], Self]) -> Self:
        """Apply functions from timeline to timeline, in order."""
        return reduce(lambda line, step: step(line), steps, self)

    def drop(self, *names: str) -> Self:
        """Remove helper columns."""
        return self.with_rows(self.rows.drop(*names))

    def keep(self, *names: str) -> Self:
        """Keep only some costly columns, and compute them once however often ``carry`` follows."""
        if not self.sliced:
            return self.with_rows(self.rows.select(*self.keys, self.time, *names))
        kept = materialize(
            self.rows.select(*self.groups, self.time, IS_OVERLAP, *names)
        )
        return replace(self, rows=kept, is_pinned=True)

    def with_rows(self, rows: DataFrame) -> Self:
        """The same series with other columns; the grouping columns must have been kept."""
        return replace(self, rows=rows)

    def where(self, condition: Column) -> Self:
        """Keep some rows. Slices no longer overlap, so only ``carry`` may look at other rows."""
        return self._without_overlap(self._own_rows().where(condition))

    def fan_out(self, key: str, variants: Sequence[Column]) -> Self:
        """Make one series per struct in ``variants``, told apart by the struct's field ``key``."""
        rows = self.rows.select("*", inline(array(*variants)))
        return replace(self, rows=rows, keys=(*self.keys, key))

    def carry(self, **values: RunningAggregate) -> Self:
        """Add running values. As after ``where``, slices no longer overlap."""
        own = self._own_rows()
        window = self.window
        within = {
            name: run.fold(run.value).over(window.rowsBetween(*run.frame))
            for name, run in values.items()
        }
        rows = own.withColumns(within)
        if not self.sliced:
            return self._without_overlap(rows)

        rest = {name: f"_rest_of_{name}" for name in values}
        slices = Window.partitionBy(*self.keys).orderBy(SLICE)
        summaries = [
            run.summary(col(self.time)).alias(name) for name, run in values.items()
        ]
        others = [
            run.across(col(name), slices).alias(rest[name])
            for name, run in values.items()
        ]
        carried = (
            own.where(col(SLICE).isNotNull())
            .groupBy(self.groups)
            .agg(*summaries)
            .select(*self.groups, *others)
        )
        # Over pinned rows a chain of summaries stays one query, which computes each of them once.
        carried = carried if self.is_pinned else materialize(carried)
        # One row per slice, and slicing bounds their number. The join leaves the rows in place.
        rows = rows.join(broadcast(carried), self.groups, "left").withColumns(
            {
                name: run.merge(col(name), col(rest[name]))
                for name, run in values.items()
            }
        )
        return self._without_overlap(rows.drop(*rest.values()))

    def to_frame(self) -> DataFrame:
        """The rows, each once, with the columns added."""
        return self._own_rows().drop(SLICE, IS_OVERLAP) if self.sliced else self.rows

    def _own_rows(self) -> DataFrame:
        return self.rows.where(~self.borrowed) if self.sliced else self.rows

    def _without_overlap(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows, lookback=0, lookahead=0)
