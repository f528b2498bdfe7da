"""Keyed Parquet tables: overwrite, upsert, append, compact and delete.

A table is plain partitioned Parquet that any reader can open. A write lists and rewrites only the
affected partitions, through a staging directory next to the table, so an interrupted job neither
loses nor duplicates rows. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lag,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barwright.errors import JobError
from barwright.operators import keyed
from barwright.schemas import DOUBLE, LONG, TEXT, build_schema
from barwright.session import small_file_settings, get_bucket_count
from barwright.sources import files
from barwright.sources.frames import empty
from barwright.sources.small_files import write_files
from barwright.sources.staging import (
    Staging,
    require_no_pending_writes,
    get_staging_path,
)

MERGE, OVERWRITE = WRITE_MODES = ("merge", "overwrite")

FILE_BYTES = 128 * 2**20
_PARALLEL_WRITES = 8
_MARK = "_MARK"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_write_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not a supported write mode."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}")


def hash_bucket(key: Column, num_buckets: Column) -> Column:
    """Return a partition value such as ``2of4``, which also encodes the number of buckets."""
    return concat_ws("of", pmod(xxhash64(key), num_buckets) + 1, num_buckets)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, partitioned by ``folders`` and sorted by ``keys`` in each file.

    A row's key must determine its partition, and partition values must be path-safe. A partition
    column that is not in ``schema`` is a string, ``derived`` on write and hidden from readers.
    Set ``small_folders`` when there are very many partitions and most of them hold few rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    folders: tuple[str, ...] = ()
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)
    small_folders: bool = False

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return any(files.list_children(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read all rows with the declared schema; the result is empty if the table does not exist.

        Fails while a write is pending, since some rows may then be in neither directory.
        """
        require_no_pending_writes(self.spark, self.path)
        if not self.exists():
            return empty(self.spark, self.schema)
        return self._scan().select(self.schema.names)

    def folder_name(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        return self._folder(self.derived)

    def read_folders(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions. Intended for the table's writer."""
        self._open()
        return self._read(self._stored(partitions))

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to. Intended for the table's writer."""
        return self.read_folders(self._folders_of(rows))

    def mark(self, text: str) -> None:
        """Write a marker, such as what was published from the table. The next write clears it."""
        files.touch(self.spark, f"{self.path}/{_MARK}", text)

    def is_marked(self, text: str | None) -> bool:
        """Return whether the table is unchanged since it was marked with ``text``."""
        path = f"{self.path}/{_MARK}"
        if not text or not files.exists(self.spark, path):
            return False
        return files.tail(self.spark, path, len(text.encode()) + 1) == text.encode()

    def resume(self) -> None:
        """Complete an interrupted write. Called before every modification."""
        self._staging.resume()

    def write(self, rows: DataFrame, mode: str) -> None:
        """Upsert in ``merge`` mode, or replace the whole table in ``overwrite`` mode."""
        validate_write_mode(mode)
        (self.upsert if mode == MERGE else self.overwrite)(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table and its schema. The old rows stay until all new ones are computed."""
        self.resume()
        if self.exists():
            self._staging.commit(table=rows.select(self.schema.names))
        else:
            self._create(rows)

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[..., DataFrame] = keyed.upsert,
        outline: DataFrame | None = None,
    ) -> None:
        """Replace existing rows whose key is in ``rows``, and insert the rest.

        Affected partitions are compacted as a side effect. ``rows`` is evaluated several times.
        If that is expensive, materialize it, or pass a cheap ``outline`` DataFrame with the same
        keys and partition columns.
        """
        rows = rows.select(self.schema.names)
        outline = rows if outline is None else outline
        if not self._open():
            self._create(rows)
        elif affected_partitions := self._folders_of(outline):
            existing = self._stored(affected_partitions)
            self._rewrite(
                existing, folders=merge(self._read(existing), rows, self.keys, outline)
            )

    def absorb(
        self, updates: DataFrame, choose: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert, using ``choose`` to deduplicate existing and new rows to one per key."""
        updates = updates.select(self.schema.names)
        if not self._open():
            self._create(choose(updates))
        elif affected_partitions := self._folders_of(updates):
            existing = self._stored(affected_partitions)
            merged = choose(self._read(existing).unionByName(updates))
            self._rewrite(existing, folders=merged.select(self.schema.names))

    def insert_missing(self, rows: DataFrame) -> None:
        """Append only the rows whose key is not in the table, so that retries are idempotent."""
        if self._open():
            rows = rows.join(self.read_alongside(rows), list(self.keys), "left_anti")
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, without checking for duplicate keys."""
        if self._open():
            self._save(self._balanced(rows), "append")
        else:
            self._create(rows)

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` belong to. The caller must stage ``rows``."""
        self._save(self._balanced(rows), "overwrite", "dynamic")

    def file_count(self) -> int:
        """Return the number of non-empty data files."""
        return self._files(self._scan()).count() if self.exists() else 0

    def compact(self, condition: Column, file_bytes: int = FILE_BYTES) -> None:
        """Compact partitions into files of up to about ``file_bytes`` with disjoint key ranges.

        A partition is rewritten if it has more files than its size requires, or files whose key
        ranges overlap. Only partitions with a row matching ``condition`` are considered.
        """
        if not self._open():
            return
        stats = (
            self._files(self._scan(), wanted=bool_or(condition))
            .groupBy("folder")
            .agg(
                F.count("*").alias("files"),
                ceil(F.sum("file_size") / file_bytes).alias("needed"),
                bool_or("wanted").alias("wanted"),
            )
            .where("wanted AND files > 1")
            .collect()
        )
        well_sized = [row.folder for row in stats if row.files <= row.needed]
        compacted = set(well_sized) - self._overlapping(well_sized)
        if targets := {
            row.folder: row.needed for row in stats if row.folder not in compacted
        }:
            rows = self._read(list(targets))
            self._rewrite(
                list(targets), clustered=rows, file_counts=self._file_counts(targets)
            )

    def remove(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true, rewriting only their partitions."""
        if not self._open():
            return
        match = condition.eqNullSafe(True)
        affected = (
            self._scan()
            .groupBy(self._folder().alias("folder"))
            .agg(bool_or(match).alias("some"), bool_and(match).alias("all"))
            .where(col("some"))
            .collect()
        )
        if affected:
            self._rewrite(
                [row.folder for row in affected],
                folders=self._read(
                    [row.folder for row in affected if not row.all]
                ).where(~match),
                file_counts=self._file_counts(
                    {row.folder: 0 for row in affected if row.all}
                ),
            )

    def _open(self) -> bool:
        """Resume pending writes, validate the partitioning and return whether the table exists."""
        self.resume()
        entry = next(files.list_children(self.spark, self.path), None)
        child = entry and next(
            files.list_children(self.spark, f"{self.path}/{entry}"), None
        )
        for name, column in zip((entry, child), self.folders):
            if name and not name.startswith(f"{column}="):
                raise JobError(
                    f"{self.path} is not in folders by {', '.join(self.folders)}"
                )
        return entry is not None

    def _create(self, rows: DataFrame) -> None:
        """Create the table atomically from its initial rows."""
        if files.exists(self.spark, self.path):
            self._staging.commit(folders=rows.select(self.schema.names))
            files.touch(self.spark, f"{self.path}/_SUCCESS")
            return
        with files.own_folder(self.spark, get_staging_path(self.path)) as staging_dir:
            replace(self, path=f"{staging_dir}/rows")._fill(self._balanced(rows))
            files.rename(self.spark, f"{staging_dir}/rows", self.path)

    def _fill(self, rows: DataFrame) -> None:
        """Write to a new path that is not yet visible to readers."""
        root = (
            files.to_local_path(self.spark, self.path) if self.small_folders else None
        )
        if root is None:
            self._save(rows, "append")
            return
        file_path = format_string(
            "%s/part-%05d.parquet", self._folder(), spark_partition_id()
        )
        columns = [column for column in rows.columns if column not in self.folders]
        write_files(
            rows.sortWithinPartitions(*self.folders, *self.keys),
            file_path,
            columns,
            root,
        )
        files.touch(self.spark, f"{self.path}/_SUCCESS")

    def _rewrite(self, existing: list[str], **frames: DataFrame) -> None:
        """Rewrite partitions, failing if the declared schema would drop stored columns."""
        columns = (
            self.spark.read.parquet(f"{self.path}/{existing[0]}").columns
            if existing
            else ()
        )
        if undeclared := set(columns) - set(self.schema.names):
            raise JobError(
                f"rewriting {self.path} would lose {', '.join(sorted(undeclared))}"
            )
        self._staging.commit(**frames)

    @property
    def _staging(self) -> Staging:
        return Staging(self.spark, get_staging_path(self.path), self._publish)

    def _publish(
        self,
        table: DataFrame | None = None,
        folders: DataFrame | None = None,
        clustered: DataFrame | None = None,
        file_counts: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the affected partitions, with the staged rows."""
        counts = {} if file_counts is None else dict(file_counts.collect())
        if table is not None:
            self._save(self._balanced(table), "overwrite")
        elif folders is not None:
            self.replace_folders(folders)
        else:
            self._save(self._clustered(clustered, counts), "overwrite", "dynamic")
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            list(
                pool.map(
                    self._write_no_rows, [name for name, n in counts.items() if not n]
                )
            )

    def _write_no_rows(self, partition: str) -> None:
        """Truncate a partition by path, since a partitioned write skips empty partitions."""
        empty_df = empty(self.spark, self.schema).drop(*self.folders)
        empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _file_counts(self, counts: Mapping[str, int]) -> DataFrame:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        schema = build_schema(folder=TEXT, files=LONG)
        return self.spark.createDataFrame(
            pa.table(columns, schema.names), schema
        ).coalesce(1)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self.schema.names, *(v.alias(name) for name, v in self.derived.items())
        )

    def _clustered(self, rows: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
        """Repartition to one task per file, with disjoint key ranges in multi-file partitions."""
        rows = self._placed(rows)
        partition = self._folder()
        multi_file = {name: count for name, count in file_counts.items() if count > 1}
        df = rows.where(~partition.isin(list(multi_file))).repartition(partition)
        for name, count in multi_file.items():
            df = df.union(
                rows.where(partition == name).repartitionByRange(count, *self.keys)
            )
        return df

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance to one task per partition; Spark splits large ones and coalesces small ones."""
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            # The rebalance hint requires adaptive query execution (AQE).
            return self._placed(rows).repartitionByRange(*self.folders, *self.keys)
        return self._placed(rows).hint("rebalance", *self.folders)

    def _save(self, rows: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        if files.exists(self.spark, f"{self.path}/{_MARK}"):
            self.mark("")
        # Prices and indicators have high cardinality, so dictionary encoding only slows writes.
        encoding_options = {
            f"parquet.enable.dictionary#{column.name}": False
            for column in self.schema
            if column.dataType == DOUBLE
        }
        (
            rows.sortWithinPartitions(*self.folders, *self.keys)
            .write.mode(mode)
            .options(**encoding_options)
            .option("partitionOverwriteMode", overwrite_mode)
            # With the default attempt id, the commit would include a killed job's orphaned files.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .partitionBy(*self.folders)
            .parquet(self.path)
        )

    def _scan(self, partitions: Sequence[str] = ("",)) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(self.schema, **dict.fromkeys(self.derived, TEXT))
        )
        paths = [f"{self.path}/{partition}" for partition in partitions]
        with small_file_settings(self.spark):
            return reader.option("basePath", self.path).parquet(*paths)

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        rows = self._scan(partitions) if partitions else empty(self.spark, self.schema)
        return rows.select(self.schema.names)

    def _folder(self, values: Mapping[str, Column] | None = None) -> Column:
        def build_path_segment(name: str) -> Column:
            value = (values or {}).get(name, col(name)).cast(TEXT)
            return concat(lit(f"{name}="), coalesce(value, lit(_NULL_PARTITION)))

        return concat_ws("/", *map(build_path_segment, self.folders))

    def _folders_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition paths of ``rows``, bounded by the partition count."""
        if not self.folders:
            return [] if rows.isEmpty() else [""]
        return [row[0] for row in rows.select(self.folder_name()).distinct().collect()]

    def _stored(self, partitions: Sequence[str]) -> list[str]:
        if len(self.folders) == 1:
            existing = set(files.list_children(self.spark, self.path))
            return [name for name in partitions if name in existing]
        return [
            name
            for name in partitions
            if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def _files(self, scan: DataFrame, **aggs: Column) -> DataFrame:
        keys = (
            self._folder().alias("folder"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        return scan.groupBy(*keys).agg(
            F.count("*"), *(v.alias(name) for name, v in aggs.items())
        )

    def _overlapping(self, partitions: list[str]) -> set[str]:
        if not partitions:
            return set()
        key = struct(*self.keys)
        window = Window.partitionBy("folder").orderBy("low", "high")
        ranges = self._files(self._scan(partitions), low=F.min(key), high=F.max(key))
        overlaps = ranges.withColumn("clash", lag("high").over(window) > col("low"))
        return {
            row.folder
            for row in overlaps.where("clash").select("folder").distinct().collect()
        }


def bucketed_table(
    spark: SparkSession, path: str, schema: StructType, keys: tuple[str, ...]
) -> Table:
    """Return a table hash-partitioned by its first key, so small updates affect few partitions.

    An existing table keeps the number of buckets that it was created with.
    """
    entry = next(files.list_children(spark, path), "")
    count = (
        int(entry.rpartition("of")[2])
        if entry.startswith("bucket=")
        else get_bucket_count(spark)
    )
    bucket = hash_bucket(col(keys[0]), lit(count))
    return Table(spark, path, schema, keys, ("bucket",), {"bucket": bucket})
