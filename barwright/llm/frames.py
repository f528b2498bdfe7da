"""DataFrame helpers for the text operators: column access, Arrow UDFs and materialization."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barwright.sources.files import own_folder
from barwright.workspace import new_scratch_path, get_checkpoint_root

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20
ROW_BYTES = 256
# Spark's default 64 MB batch is buffered several times off-heap during transfer to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def named(name: str) -> Column:
    """Return a column by its literal name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def others(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in rows.columns if name.lower() not in excluded]


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element in a higher-order function.
    """
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns so that downstream filters do not recompute the struct."""
    return inline(array(struct_col))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES``. Strings and lists are never split, even if larger."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(values)]):
        if end > start:
            yield values[start:end]


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Lower the session's Arrow batch size unless it has been configured explicitly."""
    if rows.sparkSession.conf.get(BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)


def _iter_batch_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_slices(batch)
    # Workers are reused across tasks, so idle ones would otherwise retain their peak Arrow memory.
    pa.default_memory_pool().release_unused()


def map_partition_slices(
    rows: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``compute`` to each partition's ``input_col`` slices, returning rows of ``schema``."""
    _limit_arrow_batch_size(rows)
    return rows.select(input_col).mapInArrow(
        lambda batches: compute(_iter_batch_slices(batch[0] for batch in batches)),
        schema,
    )


def with_arrow_columns(
    rows: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_col``.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def compute_struct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_batch_slices(batches):
            columns = zip(compute(values), arrow_fields, strict=True)
            yield pa.StructArray.from_arrays(
                [_as_arrow(column, field.type) for column, field in columns],
                fields=arrow_fields,
            )

    _limit_arrow_batch_size(rows)
    return rows.select(
        *others(rows, struct_type.names), expand_struct(compute_struct(input_col))
    )


def _as_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose i-th element is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives Spark the size statistics it
    needs to choose between a broadcast join and a shuffle.
    """
    path = _new_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it wrote."""
    path = _new_path(spark, label)
    with own_folder(spark, get_checkpoint_root(spark).rstrip("/")) as scratch_dir:
        token = _scratch_dir.set(scratch_dir)
        try:
            rows = compute()
        finally:
            _scratch_dir.reset(token)
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _new_path(spark: SparkSession, label: str) -> str:
    scratch_dir = _scratch_dir.get()
    return (
        new_scratch_path(spark, label)
        if scratch_dir is None
        else f"{scratch_dir}/{label}-{uuid.uuid4().hex}"
    )
