"""Compare queries with their SQL equivalents on stored, edge-case and empty datasets."""

import pytest

from tests.awkward_helpdesk import write_edge_case_helpdesk
from tests.builders import write_helpdesk
from tests.helpers import (
    LARGE_DATA_CONF,
    QueryResults,
    assert_same_rows,
    run_sql,
    settings,
)
from ticketloom.plans.catalog import all_queries, all_sql_statements

QUERIES = all_queries()
STATEMENTS = all_sql_statements()


def assert_matches_sql(results, query_name):
    expected_columns, expected_rows = run_sql(results.folder, STATEMENTS[query_name])
    assert results.columns(query_name) == expected_columns
    assert_same_rows(results.rows(query_name), expected_rows)


@pytest.fixture(scope="module")
def on_stored_tables(spark, data_dir):
    return QueryResults(spark, f"{data_dir}/sf0.01", STATEMENTS)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, tmp_path_factory):
    folder = write_edge_case_helpdesk(tmp_path_factory.mktemp("awkward"))
    with settings(spark, LARGE_DATA_CONF):
        return QueryResults(spark, folder, STATEMENTS)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return QueryResults(
        spark, write_helpdesk(tmp_path_factory.mktemp("empty")), QUERIES
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_stored_tables(on_stored_tables, name):
    assert_matches_sql(on_stored_tables, name)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_hot_keys_split(on_awkward_tables, name):
    assert_matches_sql(on_awkward_tables, name)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    assert_matches_sql(on_empty_tables, name)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_empty_tables_return_no_rows_except_weekly_mail(on_empty_tables, name):
    rows = on_empty_tables.rows(name)
    assert len(rows) == (1 if name in ("export_to_weekly_mail", "report_outbox") else 0)
