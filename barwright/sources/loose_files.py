"""Readers for directories of Parquet files that may have different schemas or be corrupt.

Footers are validated on the executors, then files with the same schema are read together. A file
is considered successfully read only if its row count matches its footer. Like Spark's own file
index, this keeps one small record per file in driver memory.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    conv,
    count,
    least,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    timestamp_micros,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from barwright.schemas import LONG, TEXT, build_schema
from barwright.session import changed_settings, small_file_settings
from barwright.sources import files
from barwright.sources.frames import require
from barwright.workspace import materialize

EMPTY, UNREADABLE = "empty", "unreadable"

# Larger files cost too much to load just for a footer. They are rare, so the driver opens them.
_LOADABLE_BYTES = 64 * 2**20
# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_MARK, _TRAILER_BYTES = b"PAR1", 8
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FOOTER_SCHEMA = build_schema(
    path=TEXT, rows=LONG, layout=TEXT, in_nanos=ArrayType(TEXT)
)
# Spark has no type for the nanosecond timestamps that pandas writes, but can read them as longs.
_NANOS_AS_LONG_SETTINGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}


@dataclass(frozen=True)
class LooseFiles:
    """The result of reading Parquet files: rows grouped by schema, plus the rejected files.

    ``groups`` has one DataFrame per schema, with a ``file_key`` column and a ``row`` struct.
    ``rejected`` has the ``file_key`` and ``status`` of each empty or unreadable file. Some rows
    from a corrupt file may still appear in ``groups``.
    """

    groups: list[DataFrame]
    rejected: DataFrame


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path``, ``length`` and ``file_key`` (path relative to ``root``) of all files."""
    require(spark, root, "folder of files")
    with small_file_settings(spark):
        files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    # Scans skip zero-byte files, but Spark's file listing still includes them.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return _with_file_key(
        paths_df.join(files_df, "path", "left").fillna({"length": 0}), root
    )


def watch_files(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``list_files`` output, up to ``max_files`` per batch, skipping zero-byte files."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_file_key(reader.load(root, "binaryFile"), root)


def read_files(files_df: DataFrame) -> LooseFiles:
    """Read and materialize the listed files, so results stay consistent if one is overwritten."""
    with small_file_settings(files_df.sparkSession):
        return _read_files(files_df)


def _read_files(files_df: DataFrame) -> LooseFiles:
    spark = files_df.sparkSession
    input_files = files_df.collect()
    key_by_path = {file.path: file.file_key for file in input_files}
    expected_counts = dict.fromkeys(key_by_path.values())
    paths_by_schema = defaultdict(list)
    for footer in _read_footers(
        spark, {file.path: file.length for file in input_files}
    ):
        expected_counts[key_by_path[footer["path"]]] = footer["rows"]
        if footer["rows"]:
            paths_by_schema[footer["layout"], tuple(footer["in_nanos"])].append(
                footer["path"]
            )
    groups = []
    for (_, in_nanos), paths in sorted(paths_by_schema.items()):
        root_length = len(paths[0]) - len(key_by_path[paths[0]])
        groups += _read_schema_group(spark, paths, in_nanos, root_length)

    counts_data = {
        "file_key": list(expected_counts),
        "rows": list(expected_counts.values()),
    }
    schema = build_schema(file_key=TEXT, rows=LONG)
    reconciliation_df = reduce(
        DataFrame.union,
        (group_df.select("file_key", lit(-1).cast(LONG)) for group_df in groups),
        spark.createDataFrame(
            pa.table(counts_data, schema=to_arrow_schema(schema)), schema
        ),
    )
    status = when(~F.sum("rows").eqNullSafe(0), UNREADABLE).when(count("*") == 1, EMPTY)
    return LooseFiles(
        groups,
        reconciliation_df.groupBy("file_key").agg(status.alias("status")).dropna(),
    )


def _with_file_key(files_df: DataFrame, root: str) -> DataFrame:
    qualified_root = files.qualify_path(files_df.sparkSession, root)
    depth = len([part for part in qualified_root.split("/") if part])
    file_key = regexp_replace("path", rf"\A([^/]+/+){{{depth}}}", "")
    return files_df.select("path", "length", file_key.alias("file_key"))


def _escape_globs(paths: list[str]) -> list[str]:
    """Escape glob characters so that Spark treats the paths literally."""
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]


def _read_footers(spark: SparkSession, lengths: dict[str, int]) -> Iterator[dict]:
    """Yield the metadata of each file that has a valid Parquet footer."""
    small_file_paths = [
        path for path, length in lengths.items() if length <= _LOADABLE_BYTES
    ]
    for path in lengths.keys() - small_file_paths:
        trailer = files.tail(spark, path, _TRAILER_BYTES)
        footer_size = int.from_bytes(trailer[:4], "little")
        if trailer.endswith(_MARK):
            yield from _parse_footer(
                path, files.tail(spark, path, footer_size + _TRAILER_BYTES)
            )
    if small_file_paths:
        contents_df = spark.read.load(
            _escape_globs(small_file_paths), "binaryFile", ignoreCorruptFiles=True
        )
        footers_df = contents_df.select(
            "path", _footer_bytes(col("content")).alias("tail")
        )
        yield from footers_df.mapInArrow(
            _parse_footers, _FOOTER_SCHEMA
        ).toArrow().to_pylist()


def _footer_bytes(content: Column) -> Column:
    big_endian_size = concat(
        *(substring(content, -offset, 1) for offset in range(5, 9))
    )
    size = conv(F.hex(big_endian_size), 16, 10).try_cast(LONG) + _TRAILER_BYTES
    size = least(size, F.length(content)).cast("int")
    return substring(content, -size, size)


def _parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = [
            footer for file in batch.to_pylist() for footer in _parse_footer(**file)
        ]
        yield pa.RecordBatch.from_pylist(footers, to_arrow_schema(_FOOTER_SCHEMA))


def _parse_footer(path: str, tail: bytes) -> Iterator[dict]:
    try:
        footer = pq.read_metadata(pa.BufferReader(_MARK + tail))
        schema = footer.schema.to_arrow_schema()
    except (pa.ArrowException, OSError):
        return
    leaf_columns = [
        (leaf.path, leaf.physical_type, str(leaf.logical_type))
        for leaf in footer.schema
    ]
    schema_hash = hashlib.sha256(
        repr((schema.types, leaf_columns)).encode()
    ).hexdigest()
    in_nanos = [
        name
        for name, _, logical_type in leaf_columns
        if re.match("Timestamp.*nanoseconds", logical_type)
    ]
    yield {
        "path": path,
        "rows": footer.num_rows,
        "layout": schema_hash,
        "in_nanos": in_nanos,
    }


def _read_schema_group(
    spark: SparkSession, paths: list[str], in_nanos: tuple[str, ...], root_length: int
) -> list[DataFrame]:
    """Read files that share a schema. Return an empty list if Spark does not support the schema."""

    def normalize_column(name: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        if name in in_nanos:
            column = timestamp_micros(call_function("div", column, lit(1000)))
        return column.alias(name)

    with changed_settings(spark, _NANOS_AS_LONG_SETTINGS):
        try:
            df = spark.read.option("ignoreCorruptFiles", True).parquet(
                *_escape_globs(paths)
            )
        except PySparkException:
            return []
        # Plus signs are literal in a URI path; escape them so they are not decoded as spaces.
        uri = df.metadataColumn("_metadata")["file_path"]
        path = url_decode(replace(uri, lit("+"), lit("%2B")))
        file_key = substr(path, lit(root_length + 1)).alias("file_key")
        return [
            materialize(
                df.select(
                    file_key, struct(*map(normalize_column, df.columns)).alias("row")
                )
            )
        ]
