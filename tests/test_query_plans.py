"""Check that physical plans have the optimizations needed to scale to large tables."""

import re

import pytest

from tests.awkward_helpdesk import BUSY_TICKET, write_edge_case_helpdesk
from tests.helpers import settings
from ticketloom.operators.ordered import next_row
from ticketloom.operators.timeline import Timeline
from ticketloom.operators.pages import entity_table, parse_pages
from ticketloom.plans.catalog import all_queries
from ticketloom.sources.logs import read_export_pages
from ticketloom.sources.logs import read_log


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            all_queries()[query_name](spark, f"{data_dir}/sf0.001").explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def test_weekly_report_scans_each_log_once_and_prunes_free_text_columns(plan_of):
    plan = plan_of("weekly_report")
    assert plan.count("FileScan") == 3
    assert not re.search(
        r"subject|description|tags|Python|CartesianProduct|NestedLoop", plan
    )


def test_partial_deduplication_precedes_shuffle_and_joins_add_no_shuffles(plan_of):
    plan = plan_of("ticket_facts")
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == count_shuffles(plan)
        == 3
    )


def test_large_user_table_uses_salted_join_instead_of_broadcast(plan_of, as_if_huge):
    plan = plan_of("ticket_facts")
    # Only the hot-key list, whose row count is known, is broadcast.
    broadcasts = [
        line for line in plan.splitlines() if "Broadcast" in line and "Join" in line
    ]
    assert broadcasts and all("_key_hash" in line for line in broadcasts)
    assert re.search(r"hashpartitioning\(assignee_id#\d+L, _salt", plan)


def test_start_time_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(updated_at,2024-01-15" in plan_of(
        "facts_since_start_time"
    )


def test_timeline_steps_share_one_shuffle(plan_of):
    assert count_shuffles(plan_of("time_in_status")) == 1


def test_hot_ticket_avoids_single_window_partition(spark, tmp_path, capsys, as_if_huge):
    log_df = read_log(spark, write_edge_case_helpdesk(tmp_path), "tickets")
    timeline = (
        Timeline.of(log_df, "status").changes("status").look(next=next_row("status"))
    )
    hot_filter = f"ticket_id = {BUSY_TICKET}"
    assert (
        timeline.usual.where(hot_filter).isEmpty()
        and not timeline.hot.where(hot_filter).isEmpty()
    )

    timeline.hot.explain()
    assert "windowspecdefinition(ticket_id" not in capsys.readouterr().out
    timeline.usual.explain()
    assert count_shuffles(capsys.readouterr().out) == 1


def test_each_page_is_parsed_once(spark, data_dir, capsys):
    entity_table(
        parse_pages(read_export_pages(spark, f"{data_dir}/sf0.001")), "tickets"
    ).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
