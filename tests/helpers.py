"""Result assertions and shared test utilities."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from html.parser import HTMLParser
from itertools import takewhile

import duckdb
import pandas as pd

from ticketloom.operators.skew import HOT_KEY_ROWS_SETTING
from ticketloom.plans.catalog import all_queries, with_shared_ctes
from ticketloom.sources.logs import LOG_TABLES

# Force large-table query plans: disable automatic broadcast joins and lower the hot key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "12",
}

TABLES = (*LOG_TABLES.values(), "export_pages", "contact_lists")


def rows_of(frame):
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in frame.collect()]


def run_sql(dataset_dir, sql):
    """Run a DuckDB query on the tables in `dataset_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


class QueryResults:
    """Results of catalog queries on one dataset, run concurrently as each leaves most cores idle.

    A failed query raises only in the tests that access its result.
    """

    def __init__(self, spark, dataset_dir, query_names):
        def run_query(name):
            result_df = all_queries()[name](spark, dataset_dir)
            return result_df.columns, result_df.collect()

        self.folder = dataset_dir
        with ThreadPoolExecutor(8) as pool:
            self._outcomes = {
                name: pool.submit(run_query, name) for name in query_names
            }

    def columns(self, name):
        return self._outcomes[name].result()[0]

    def rows(self, name):
        return self._outcomes[name].result()[1]

    def table(self, name):
        return pd.DataFrame(self.rows(name), columns=self.columns(name))

    def exact(self, sql):
        """Return the rows of a DuckDB query that uses shared CTEs such as `facts` or `timeline`."""
        return run_sql(self.folder, with_shared_ctes(sql))[1]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counting_rows(spark):
    """Count input (`read`) and shuffle write (`shuffled`) records for stages run in the block."""
    sc = spark.sparkContext._jsc.sc()
    counts = {"read": 0, "shuffled": 0}

    def iter_stages_desc():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_desc()), -1)
    yield counts
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_desc()
    ):
        counts["read"] += stage.inputRecords()
        counts["shuffled"] += stage.shuffleWriteRecords()


def parse_html_tables(html):
    """Parse each HTML table into rows of cell text, with the header row first."""
    reader = _TableReader()
    reader.feed(html)
    return reader.tables


class _TableReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self._in_cell = [], False

    def handle_starttag(self, tag, attrs):
        assert not self._in_cell, f"unescaped <{tag}> inside a cell"
        if tag == "table":
            assert dict(attrs)["class"] == "table table-striped"
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("th", "td"):
            self.tables[-1][-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, data):
        if self._in_cell:
            self.tables[-1][-1][-1] += data
