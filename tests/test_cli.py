"""End-to-end CLI tests, from landed files to the outbox. People and addresses are fictional."""

import json

import pytest

from tests.builders import ticket, user, write_helpdesk
from ticketloom.cli import main


@pytest.fixture
def run(spark, capsys):
    def invoke(command):
        main(command.split())
        return capsys.readouterr().out

    return invoke


def test_mail_report_replay_and_strict_mode_failure(run, tmp_path):
    response = {
        "tickets": [{"id": 1, "status": "solved", "assignee_id": 7}],
        "users": [{"id": 7, "name": "Robo"}],
        "metric_sets": [{"id": 2, "ticket_id": 1, "solved_at": "2024-01-25T10:00:00Z"}],
    }
    contacts = {"audience_id": "leads", "data": [{"email": "lead@example.com"}]}
    for name, content in (("pages", response), ("contacts", contacts)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.json").write_text(json.dumps(content))
    (tmp_path / "pages" / "2.json").write_text("cut off")
    load_args = f"--pages {tmp_path}/pages --one-page-per-file --store {tmp_path}/out"

    mail_args = (
        f"--contacts {tmp_path}/contacts --audience leads --sender desk@example.com"
    )
    output = run(f"mail {load_args} {mail_args} --as-of 2024-01-29")
    assert "(2024-01-22 - 2024-01-29)' for 1 recipients; 1 pages quarantined" in output

    tables = run(f"report --source {tmp_path}/out --as-of 2024-01-29 --bot-name Robo")
    assert tables.count("Robo") == 2 and "Support Team" not in tables
    run(f"report --source {tmp_path}/out --as-of 2024-01-29 --out {tmp_path}/report")
    assert {path.name for path in (tmp_path / "report").iterdir()} == {
        "groups",
        "agents",
    }

    with pytest.raises(SystemExit, match="1 broken page"):
        run(f"facts {load_args} --strict")


def test_backfill_output_is_the_same_for_logs_and_loaded_facts(run, data_dir, tmp_path):
    load = f"load --data {data_dir}/sf0.001 --load-id all --store {tmp_path}/current"
    assert "is now merged" in run(load) and "was already merged" in run(load)
    backfill = "backfill --first-end 2024-01-01 --as-of 2024-01-29"
    from_logs = run(f"{backfill} --source {data_dir}/sf0.001 --store {tmp_path}/a")
    assert from_logs == run(
        f"{backfill} --source {tmp_path}/current --store {tmp_path}/b"
    )
    assert " 0 rows" not in from_logs


def test_erase_prints_counts_and_redacted_log_paths(spark, run, tmp_path):
    tickets = [ticket(key, None, "open", requester_id=7) for key in (1, 2)]
    users = [user(7, None, "Kim", user_role="end-user", active=False)]
    folder = write_helpdesk(tmp_path / "logs", tickets=tickets, users=users)
    output = run(f"erase --data {folder} --store {tmp_path}/erased")
    assert "Erased 2 tickets" in output and "Erased 1 users" in output
    assert spark.read.parquet(output.split()[-1]).select("id", "name").collect() == [
        (7, None)
    ]


def test_queries_can_be_listed_and_written(spark, run, data_dir, tmp_path):
    assert "report_reconciliation" in run("list")
    run(
        f"query report_reconciliation --data {data_dir}/sf0.001 --out {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 8
