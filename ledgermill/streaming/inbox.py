"""File stream sources, micro-batch writers and backfill helpers for input tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import SCHEMAS

DEFAULT_BACKFILL_BATCHES = 3


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's Parquet files from ``path`` and its subdirectories."""
    return read_parquet_stream(spark, path, SCHEMAS[table_name], max_bytes_per_batch)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the given schema from ``path`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None], checkpoint_path: str
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``, which must be idempotent."""
    return for_each_batch_with_id(
        stream_df, lambda batch_df, _: handler(batch_df), checkpoint_path
    )


def for_each_batch_with_id(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Like ``for_each_batch``, but also pass the batch ID, which is stable across replays."""
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(handler)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming job, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    tables: Mapping[str, DataFrame],
    order_col: Column,
    build_writer: Callable[..., DataStreamWriter],
    num_batches: int = DEFAULT_BACKFILL_BATCHES,
) -> None:
    """Replay static tables through a streaming job in batches of similar size.

    Rows are replayed unchanged, in ascending order of the numeric ``order_col``. ``build_writer``
    gets one stream per table. The query stops after each batch and resumes from its checkpoint.
    """
    spark = next(iter(tables.values())).sparkSession
    with Scratch(spark) as scratch:
        for name, df in tables.items():
            batched_df = df.withColumn(
                "delivery", _assign_backfill_batch(df, order_col, num_batches)
            )
            batched_df.write.partitionBy("delivery").parquet(
                f"{scratch.path}/waiting/{name}"
            )
            scratch.create(f"inbox/{name}")
        writer = build_writer(
            *(
                read_table_stream(spark, f"{scratch.path}/inbox/{name}", name)
                for name in tables
            )
        )
        for batch_index in range(num_batches):
            for name in tables:
                if scratch.holds(
                    pending_path := f"waiting/{name}/delivery={batch_index}"
                ):
                    scratch.rename(pending_path, f"inbox/{name}/{batch_index}")
            run_available_now(writer)


def _assign_backfill_batch(
    df: DataFrame, order_col: Column, num_batches: int
) -> Column:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
