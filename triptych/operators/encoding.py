"""Dense integer codes for a categorical column of any cardinality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from triptych.operators.joins import lookup_join
from triptych.operators.ranking import with_global_index


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes a column's sorted distinct values as 0 to ``size - 1``. The lookup table stays distributed."""

    column: str
    codes: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> OrdinalEncoder:
        """Fit the encoder on the non-null values of ``column``."""
        categories = df.select(column).filter(col(column).isNotNull()).distinct()
        codes = with_global_index(categories, [column], "_code")
        return cls(column, codes, codes.count())

    def transform(self, df: DataFrame, output_column: str = "code") -> DataFrame:
        """Add each row's code as ``output_column``. Null and unseen values are encoded as ``size``."""
        encoded = lookup_join(df, self.codes, self.column)
        return encoded.withColumn(
            output_column, coalesce("_code", lit(self.size))
        ).drop("_code")
