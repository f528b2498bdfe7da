"""Normalize raw vendor price files, one per ticker and fetch, and write their cleaned copies."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    isnan,
    lit,
    regexp_replace,
    right,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from barwright.functions.times import assume_utc
from barwright.schemas import TEXT, TIMESTAMP, VENDOR_QUOTES, build_schema
from barwright.sources import files
from barwright.sources.frames import empty
from barwright.sources.loose_files import LooseFiles
from barwright.sources.small_files import write_files

# Maps each canonical column to its accepted source names, in order of precedence.
VENDOR_COLUMNS = {
    "timestamp": ["timestamp"],
    "c1_open": ["1. open"],
    "c2_high": ["2. high"],
    "c3_low": ["3. low"],
    "c4_close": ["4. close", "price"],
    "c5_volume": ["5. volume", "volume"],
}
# Leading columns of a cleaned copy; the source file's remaining columns follow.
CLEANED_COLUMNS = (
    "file_key cleaned_key ticker fetched_at timestamp price volume".split()
)

_PARTITION_COLUMN = "file"
# Types that round-trip identically whether written by Arrow or Spark.
_PRIMITIVE_TYPES = set(
    "boolean tinyint smallint int bigint float double string date timestamp".split()
)
_VENDOR_ROW_SCHEMA = build_schema(VENDOR_QUOTES, day=TIMESTAMP)


def _resolve_source_columns(df: DataFrame) -> dict[str, str | None]:
    source_names = df.schema["row"].dataType.names
    return {
        target: next((name for name in aliases if name in source_names), None)
        for target, aliases in VENDOR_COLUMNS.items()
    }


def with_vendor_columns(df: DataFrame) -> DataFrame:
    """Add the canonical columns, as strings, to rows from files that share a schema.

    Missing columns are null. A source timestamp with a date or timestamp type goes to ``day``
    instead, interpreted as UTC if it has no time zone.
    """
    dtypes = {
        column.name: column.dataType.typeName() for column in df.schema["row"].dataType
    }

    def to_string(name: str | None) -> Column:
        value = lit(None) if name is None else col("row")[name]
        is_float = dtypes.get(name) in ("float", "double")
        return (when(~isnan(value), value) if is_float else value).cast(TEXT)

    columns = {
        target: to_string(source)
        for target, source in _resolve_source_columns(df).items()
    }
    day = lit(None).cast(TIMESTAMP)
    if dtypes.get("timestamp") in ("date", "timestamp", "timestamp_ntz"):
        day, columns["timestamp"] = col("row")["timestamp"], to_string(None)
        if dtypes["timestamp"] != "timestamp":
            day = assume_utc(day.cast("timestamp_ntz"))
    return df.withColumns(columns | {"day": day})


def normalize_vendor_rows(raw_files: LooseFiles) -> DataFrame:
    """Union the rows of all files in the canonical schema, regardless of their source schemas."""
    dfs = (
        with_vendor_columns(df).select(_VENDOR_ROW_SCHEMA.names)
        for df in raw_files.groups
    )
    return reduce(
        DataFrame.union, dfs, empty(raw_files.rejected.sparkSession, _VENDOR_ROW_SCHEMA)
    )


def list_cleaned_copies(spark: SparkSession, path: str) -> set[str]:
    """Return the names of the cleaned copies at ``path``."""
    return {name.partition("=")[2] for name in files.list_children(spark, path)}


def write_cleaned_copies(cleaned: DataFrame, path: str, existing: set[str]) -> None:
    """Write cleaned rows from files that share a schema, overwriting one partition per file.

    The remaining fields of ``row`` keep their names and types, except that reserved names are
    prefixed with ``vendor_``. ``existing`` names the copies written by earlier runs, as returned
    by ``list_cleaned_copies``.
    """
    sources = _resolve_source_columns(cleaned)
    mapped = [sources[name] for name in ("timestamp", "c4_close", "c5_volume")]
    extra = [
        name for name in cleaned.schema["row"].dataType.names if name not in mapped
    ]

    def make_unique_name(name: str) -> str:
        reserved = {
            *CLEANED_COLUMNS,
            _PARTITION_COLUMN,
            *(other.lower() for other in extra if other != name),
        }
        while name.lower() in reserved:
            name = f"vendor_{name}"
        return name

    sanitized_key = regexp_replace(right("cleaned_key", lit(80)), r"[^\w-]", "_")
    partition = concat_ws("-", sanitized_key, substring(sha2("file_key", 256), 1, 16))
    passthrough = [col("row")[name].alias(make_unique_name(name)) for name in extra]
    copies = cleaned.select(
        *CLEANED_COLUMNS, *passthrough, partition.alias(_PARTITION_COLUMN)
    )
    rebalanced = copies.hint("rebalance", _PARTITION_COLUMN)
    root = files.to_local_path(cleaned.sparkSession, path)
    if (
        root
        and {dtype for _, dtype in copies.dtypes} <= _PRIMITIVE_TYPES
        and _all_copies_are_new(copies, existing)
    ):
        file = format_string(
            f"{_PARTITION_COLUMN}=%s/part-%05d.parquet",
            _PARTITION_COLUMN,
            spark_partition_id(),
        )
        write_files(
            rebalanced.sortWithinPartitions(_PARTITION_COLUMN),
            file,
            copies.columns[:-1],
            root,
        )
        files.touch(cleaned.sparkSession, f"{path}/_SUCCESS")
    else:
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(path)


def _all_copies_are_new(copies: DataFrame, existing: set[str]) -> bool:
    partitions = copies.select(_PARTITION_COLUMN).distinct()
    return not existing or existing.isdisjoint(
        partitions.toArrow()[_PARTITION_COLUMN].to_pylist()
    )
