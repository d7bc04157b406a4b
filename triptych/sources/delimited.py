"""Read delimited text dumps with an explicit all-string schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

NULL_MARKER = "\\N"


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    Quoting is disabled by default, which preserves titles with unbalanced quotes and keeps large files
    splittable. With ``quoted``, fields follow RFC 4180 and may contain separators and line breaks.
    """

    separator: str = "\t"
    null_marker: str = NULL_MARKER
    quoted: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return options for Spark's CSV source. Reads fail if the header does not match the schema."""
        return {
            "sep": self.separator,
            "nullValue": self.null_marker,
            "header": True,
            "enforceSchema": False,
            "encoding": "UTF-8",
            "quote": '"' if self.quoted else "",
            "escape": '"',
            "multiLine": self.quoted,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def normalize_nulls(df: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """Replace empty strings and the null marker with null in a DataFrame of string columns."""
    return df.select(
        *(
            when(~col(name).isin("", null_marker), col(name)).alias(name)
            for name in df.columns
        )
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    dialect: Dialect = Dialect(),
    predicate: Column | str = "true",
) -> DataFrame:
    """Read a delimited file or folder. Missing fields become null and all other values are unchanged.

    ``predicate`` is applied before null normalization so that it is pushed down to the scan.
    """
    raw_df = (
        spark.read.schema(text_schema(columns)).options(**dialect.options()).csv(path)
    )
    return normalize_nulls(raw_df.filter(predicate), dialect.null_marker)
