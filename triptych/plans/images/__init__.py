"""Built-in queries on labelled images whose file contents are stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from triptych.operators.joins import lookup_join
from triptych.plans.tables import read_table
from triptych.session import repartition_small_scan
