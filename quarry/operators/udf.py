"""Running a user's own Python code over a table, in Arrow batches.

Each task gets its rows in Arrow batches, so Python is entered once per batch, not once per
row, and the work stays partitioned across the cluster. Row functions see exact values: integers stay
integers in a batch that also holds NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each call yields zero or more output rows.

    Output rows are dicts keyed by the field names of ``schema``.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for row in batch.to_pylist() for out in fn(row)], schema=arrow)

    return df.mapInArrow(run, out_schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply a vectorised ``fn`` from a pandas batch to a pandas batch of ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
