"""Helpers for validating Parquet inputs and reading them with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barwright.errors import MissingInputError, IncompleteWriteError
from barwright.sources import files
from barwright.sources.staging import require_no_pending_writes


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def require(spark: SparkSession, path: str, input_name: str) -> None:
    """Raise an error identifying the input if it has pending writes or is missing."""
    require_no_pending_writes(spark, path)
    if not files.exists(spark, path):
        raise MissingInputError(
            f"no {input_name} at {path}; run the job that writes it first"
        )


def require_complete(spark: SparkSession, path: str, input_name: str) -> None:
    """Run the ``require`` checks and also reject uncommitted output from another Spark job."""
    require(spark, path, input_name)
    if not files.exists(spark, f"{path}/_SUCCESS") and (
        files.exists(spark, f"{path}/_temporary")
        or not any(files.list_children(spark, path))
    ):
        raise IncompleteWriteError(
            f"the {input_name} at {path} has never been written in full"
        )


def read_input(
    spark: SparkSession, path: str, schema: StructType, input_name: str = "input"
) -> DataFrame:
    """Read a required Parquet file or directory, ignoring columns that are not in ``schema``."""
    require(spark, path, input_name)
    return spark.read.schema(schema).parquet(path).select(schema.names)
