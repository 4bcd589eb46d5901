"""Column-wise functions over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of input that a function sees at once, whatever the session's batch size.
SLICE_BYTES = 16 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that very long texts don't meet in one piece."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, so that they pass through an operator whatever their names."""
    return F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns)).alias("row")


def map_columns(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, Any]]], ddl: str) -> DataFrame:
    """``df`` through a function from columns (as lists) to columns.

    ``make`` runs once in each task and returns the function, so that models and
    caches are built once for all batches of the task. A column named ``row`` stays
    beside the new ones as it is; the function must then return as many rows.
    """
    result = StructType.fromDDL(ddl)
    new = to_arrow_schema(result)
    kept = [c for c in df.columns if c == "row"]
    result = StructType([df.schema[c] for c in kept] + result.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch):
                columns = function(part.select([c for c in part.schema.names if c not in kept]).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), *(pa.array(columns[f.name], type=f.type) for f in new)],
                    names=[*kept, *new.names])

    return df.mapInArrow(run, result)
