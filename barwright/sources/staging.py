"""Staged writes with crash recovery.

Overwriting Parquet directories is not atomic, and neither is writing to two tables. New rows are
therefore fully staged and marked ready before being written to the target. If the job is
interrupted in between, the next run replays the pending write before doing anything else. Until
then, reading the table raises an error.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barwright.errors import IncompleteWriteError
from barwright.sources import files

_READY, _WRITTEN = "_READY", "_WRITTEN"
# Staging directory for multi-table writes, located in the same parent directory as the tables.
RUN_STAGING_DIR = "run.staged"


def get_staging_path(path: str) -> str:
    """Return the staging directory for the table or file at ``path``."""
    return f"{path.rstrip('/')}.staged"


def _list_ready_staging_dirs(spark: SparkSession, staging_root: str) -> list[str]:
    staging_dirs = (
        f"{staging_root}/{entry}"
        for entry in sorted(files.list_children(spark, staging_root))
    )
    return [
        staging_dir
        for staging_dir in staging_dirs
        if files.exists(spark, f"{staging_dir}/{_READY}")
    ]


def require_no_pending_writes(spark: SparkSession, path: str) -> None:
    """Raise ``IncompleteWriteError`` if the table has an unfinished staged write."""
    for staging_root in get_staging_path(path), posixpath.join(
        posixpath.dirname(path.rstrip("/")), RUN_STAGING_DIR
    ):
        if _list_ready_staging_dirs(spark, staging_root):
            raise IncompleteWriteError(
                f"a write to {path} is unfinished, and its rows wait in {staging_root}; "
                "let the job that writes the table end, or run it again"
            )


@dataclass(frozen=True)
class Staging:
    """A staging directory for a single writer. ``write`` must be idempotent."""

    spark: SparkSession
    path: str
    write: Callable[..., None]

    def commit(self, **dfs: DataFrame) -> None:
        """Stage ``dfs``, then pass the staged copies to ``write`` under the same keyword names."""
        with files.own_folder(self.spark, self.path) as staging_dir:
            staged_dfs = {}
            for name, df in dfs.items():
                # Dictionary encoding costs more than it saves for data that is read only once.
                df.write.option("parquet.enable.dictionary", False).parquet(
                    f"{staging_dir}/{name}"
                )
                staged_dfs[name] = self.spark.read.schema(df.schema).parquet(
                    f"{staging_dir}/{name}"
                )
            files.touch(self.spark, f"{staging_dir}/{_READY}")
            self._finish(staging_dir, staged_dfs)

    def resume(self) -> None:
        """Complete any commits that an earlier run staged but did not finish."""
        for staging_dir in _list_ready_staging_dirs(self.spark, self.path):
            names = files.list_children(self.spark, staging_dir)
            self._finish(
                staging_dir,
                {
                    name: self.spark.read.parquet(f"{staging_dir}/{name}")
                    for name in names
                },
            )

    def _finish(self, staging_dir: str, staged_dfs: dict[str, DataFrame]) -> None:
        self.write(**staged_dfs)
        files.rename(self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_WRITTEN}")
