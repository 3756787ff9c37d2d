"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa

from windsift import Tables
from windsift.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(clock, day="2020-01-01"):
    return datetime.fromisoformat(f"{day} {clock}")


def half_hours(count, start=datetime(2020, 1, 1)):
    return [start + timedelta(minutes=30 * i) for i in range(count)]


def make_arrow_table(schema, rows):
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of a source table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, list(rows)), schema)


def make_tables(spark, **rows_by_table):
    """Create all source tables, leaving unspecified ones empty."""
    return Tables(
        spark,
        {
            table: make_df(spark, table, rows_by_table.get(table, []))
            for table in SCHEMAS
        },
    )


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def input_files(df):
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches(df, expected):
    """Assert that `df` has the same column names, types and rows as an Arrow table.

    Row order is ignored, and doubles are compared with a tolerance of 1e-9.
    """
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in names])
        for table in (actual, expected)
    )
    for name in names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def physical_plan(df):
    """Return the formatted physical plan without truncation."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def work_done(spark):
    """Collect metrics for the Spark jobs run inside the block.

    The yielded counter is populated on exit with completed `tasks` and shuffle write `rows` and `bytes`.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(), rows=stage.shuffleWriteRecords()
            )
            metrics.update(bytes=stage.shuffleWriteBytes())


def executed_plan(df):
    """Run the query and return its final plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
