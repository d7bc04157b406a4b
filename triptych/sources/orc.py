"""Read ORC datasets and validate that the required columns are present."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_orc(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read ``columns`` and cast them to the given SQL types. Raise ``ValueError`` if any are missing."""
    df = spark.read.orc(path)
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )
