"""JSON Lines I/O for consumers without table access. Preserves nulls and timestamp precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline
from pyspark.sql.types import StructType

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to a directory, overwriting the previous export."""
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export, keeping each raw line in the ``json`` column."""
    line = col("value")
    parsed = from_json(line, schema, {**_JSON_OPTIONS, "mode": "FAILFAST"})
    return spark.read.text(path).select(inline(array(parsed)), line.alias("json"))
