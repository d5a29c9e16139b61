"""Apply a Python generator to the rows of each partition with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 256


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each partition to rows of ``schema`` with ``func``. Rows are tuples, transferred in Arrow batches."""
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield from zip(
                    *[
                        column.to_pylist()
                        for column in batch.slice(start, ROWS_PER_BATCH).columns
                    ]
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter(func(iter_rows(batches)))
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(process_partition, output_schema)
