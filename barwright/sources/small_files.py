"""Writer for large numbers of small Parquet files on a local or mounted file system.

On these file systems, Hadoop without its native library spawns a process for every directory, file
and checksum it creates, which costs far more than writing a small file's data. To avoid this,
Spark only partitions the rows, and each task writes its files with Arrow.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

_BATCHES_PER_ROW_GROUP = 32


def write_files(
    df: DataFrame, file_name: Column, columns: Sequence[str], root: str
) -> None:
    """Write each row's ``columns`` to the new file given by ``file_name`` under ``root``.

    ``root`` must be mounted on all executors, and each file's rows must be contiguous within a
    single partition. Each file is written atomically, and task retries are idempotent.
    """
    row = struct(*("`" + column.replace("`", "``") + "`" for column in columns))
    output_df = df.select(file_name.alias("name"), row.alias("row"))
    output_df.mapInArrow(partial(_write, root), "files long").collect()


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_names = pc.run_end_encode(batch[0])
        rows = pa.RecordBatch.from_struct_array(batch[1])
        bounds = pairwise([0, *encoded_names.run_ends.to_pylist()])
        for file_name, (start, end) in zip(encoded_names.values.to_pylist(), bounds):
            yield file_name, rows.slice(start, end - start)


def _write(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    temp_name, file_count = f".{uuid.uuid4().hex}", 0
    for file_name, file_batches in groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        output_dir = os.path.dirname(f"{root}/{file_name}")
        os.makedirs(output_dir, exist_ok=True)
        _write_file(f"{output_dir}/{temp_name}", map(itemgetter(1), file_batches))
        os.replace(f"{output_dir}/{temp_name}", f"{root}/{file_name}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with (
        pa.BufferedOutputStream(pa.OSFile(path, "wb"), 2**16) as sink,
        pq.ParquetWriter(
            sink, first_batch.schema, use_dictionary=False, store_schema=False
        ) as writer,
    ):
        for row_group in batched(chain([first_batch], batches), _BATCHES_PER_ROW_GROUP):
            writer.write_table(pa.Table.from_batches(row_group))
