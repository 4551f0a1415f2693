"""Test helpers for building small tables, comparing results and running SQL in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.sources.tables import SCHEMAS

Rows = list[dict]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts; dicts may have extra or missing keys."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(rows, row_type))]
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def select_columns(rows: Iterable[Mapping], *columns: str) -> Rows:
    return [{name: row.get(name) for name in columns} for row in rows]


def collect_rows(result: DataFrame) -> Rows:
    return result.toArrow().to_pylist()


def tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = result.select(*columns).collect() if columns else result.collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_table_rows(data_dir: str, table: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> Rows:
    """Run SQL in DuckDB with each input table as a view; ``overrides`` replace tables by name."""
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - overrides.keys():
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        for name, arrow_table in overrides.items():
            connection.register(name, arrow_table)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def plan_of(result: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the result has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(collected_df: DataFrame, metric: str, table: str = "") -> int:
    """Sum a metric over the executed Parquet scans, optionally for a single table."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            matches_table = (
                table in node.relation().location().rootPaths().head().toString()
            )
            total += matches_table * node.metrics().apply(metric).value()
        stack += map(node.children().apply, range(node.children().size()))
    return total


def iter_executed_plan_nodes(result: DataFrame) -> Iterator:
    """Execute a DataFrame and yield the nodes of its final physical plan."""
    result.collect()
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows_by_column(result: DataFrame) -> Counter:
    """Execute a DataFrame and count, per column, the shuffle records that included it."""
    counts = Counter()
    for node in iter_executed_plan_nodes(result):
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            counts.update(dict.fromkeys(node.schema().fieldNames(), records_written))
    return counts


def _sort_key(row: Mapping) -> list[str]:
    return [str(row[name]) for name in sorted(row) if not isinstance(row[name], float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
