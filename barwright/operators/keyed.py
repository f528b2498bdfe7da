"""Per-key DataFrame operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from barwright.session import (
    get_max_broadcast_bytes,
    get_max_broadcast_rows,
    get_max_group_rows,
)
from barwright.workspace import materialize_with_metrics, materialize

# Only the most frequent keys are salted; any other key accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the top row per key, ordered by ``order_by`` descending with nulls last.

    The result contains the keys, the ordering columns and the ``totals`` aggregated per key.
    Partial aggregation shuffles at most one candidate per key from each input partition.
    """
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    top_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_best"), *agg_exprs
    )
    return top_rows.select(*keys, "_best.*", *totals)


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key in descending order, ranked from 1 in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        col(rank_col) <= n
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on a unique key, keeping unmatched target rows.

    ``outline`` optionally supplies the source's keys, to avoid computing an expensive source twice.
    """
    source_keys = source if outline is None else outline
    return source.unionByName(target.join(source_keys, list(keys), "left_anti"))


def upsert_full_refresh(
    target: DataFrame, source: DataFrame, keys: Sequence[str], outline: DataFrame
) -> DataFrame:
    """Upsert, reading only the target's keys in the common case that every row is replaced."""
    if target.select(*keys).join(outline, list(keys), "left_anti").count():
        return upsert(target, source, keys, outline)
    return source


def upsert_groups(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Upsert on a non-unique key, replacing all target rows for each key in the source."""
    source_keys = (source if outline is None else outline).select(*keys).distinct()
    return source.unionByName(skew_aware_join(target, source_keys, keys, "left_anti"))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType | MapType):
        content_bytes = octet_length(value.cast("string"))
    else:
        return lit(24 if isinstance(data_type, DecimalType) else 8)
    return 8 + coalesce(content_bytes, lit(0))


def pin_and_check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df`` materialized, and whether it fits the broadcast row and byte limits."""
    spark = df.sparkSession
    row_bytes = sum(
        _estimate_size_bytes(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    )
    df, metrics = materialize_with_metrics(
        df, rows=count("*"), bytes=coalesce(F.sum(row_bytes), lit(0))
    )
    return df, metrics["rows"] <= get_max_broadcast_rows(spark) and metrics[
        "bytes"
    ] <= get_max_broadcast_bytes(spark)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with unique join keys.

    The lookup table is measured first and broadcast if it is small enough. Otherwise hot keys are
    salted: their rows are spread across tasks, and only their lookup rows are replicated.
    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    spark, keys = rows.sparkSession, list(keys)
    lookup, is_broadcastable = pin_and_check_broadcastable(lookup)
    if is_broadcastable:
        return rows.join(broadcast(lookup), keys, how)

    hot_keys = materialize(
        rows.groupBy(keys)
        .agg(ceil(count("*") / get_max_group_rows(spark)).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_count = least(coalesce("_salts", lit(1)), lit(4 * shuffle_partitions))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Salt by partition ID: a random salt is not retry-safe, and a hash cannot split duplicate rows.
    salted_rows = with_salt(rows, pmod(spark_partition_id(), salt_count))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def number_duplicates(rows: DataFrame, output_col: str) -> DataFrame:
    """Number each group of identical rows from 1, so that exactly one can be selected.

    Duplicates are counted, then regenerated in blocks that are distributed across tasks.
    """
    block_size = get_max_group_rows(rows.sparkSession)
    columns = rows.columns
    blocks = (
        rows.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(sequence(lit(1), "_copies", lit(block_size))))
        .repartition(*columns, "_first")
    )
    block_end = least(col("_first") + (block_size - 1), "_copies")
    return blocks.select(
        *columns, explode(sequence("_first", block_end)).alias(output_col)
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by the unique key ``order_by``, without moving them to one partition.

    Each sorted partition numbers its own rows, offset by the row count of preceding partitions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which keeps the unpartitioned window and the broadcast small.
    partition_stats = sorted_rows.groupBy("_part").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_part"))
    offsets = partition_stats.select(
        "_part", (cumulative_count - col("_last")).alias("_shift")
    )
    row_number = (col("_id") + col("_shift")).alias(output_col)
    return sorted_rows.join(broadcast(offsets), "_part").select(
        row_number, *rows.columns
    )
