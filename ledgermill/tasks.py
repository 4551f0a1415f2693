"""Arrow-based helpers for running Python on executors when Spark SQL cannot express the logic."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

ROWS_PER_BATCH = 4096
FILES_PER_BATCH = 64


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Call ``func`` with each row's values and return the yielded tuples as a DataFrame.

    Data is transferred in Arrow batches. Output batches are capped at ``batch_size`` rows however
    many one input row yields; use ``FILES_PER_BATCH`` when output rows contain whole files.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return (result for row in rows for result in func(*row))

    return map_batches(df, process_partition, schema, batch_size)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Like ``flat_map``, but call ``func`` once per partition with its Arrow batches in order."""
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, output_schema)


def make_arrow_udf(
    func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a vectorized UDF that calls ``func`` on each Arrow array.

    ``func`` must yield one ``return_type`` value per input value, in any number of output arrays.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    return F.arrow_udf(run, return_type)
