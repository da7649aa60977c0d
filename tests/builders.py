"""Row builders and writers for helpdesk test data. All names, addresses and texts are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ticketloom.sources.logs import LOG_TABLES
from ticketloom.sources.schemas import CONTACT_LIST_SCHEMA, DEFAULT_SCHEMA, PAGE_SCHEMA

TIER_FIELD = 9000000001

# Each duration is a different multiple of the reply time, so that tests catch swapped columns.
DURATION_MULTIPLES = {
    "reply": 1,
    "first_resolution": 2,
    "requester_wait": 3,
    "agent_wait": 4,
    "full_resolution": 5,
}


def to_datetime(value):
    """Parse an ISO 8601 string as a datetime; return non-string values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def ticket(
    key, updated_at, status, assignee_id=None, score=None, tier=None, **overrides
):
    custom_fields = [{"id": 1, "value": "x"}, {"id": TIER_FIELD, "value": tier}]
    return {
        "id": key,
        "updated_at": to_datetime(updated_at),
        "status": status,
        "assignee_id": assignee_id,
        "satisfaction_rating": score and json.dumps({"score": score}),
        "custom_fields": json.dumps(custom_fields),
    } | overrides


def metric_set(
    ticket_id, updated_at, solved_at=None, replies=None, minutes=None, **overrides
):
    durations = {
        f"{name}_time_in_minutes": json.dumps(
            {"business": minutes and minutes * multiple}
        )
        for name, multiple in DURATION_MULTIPLES.items()
    }
    base = {
        "id": ticket_id + 1000,
        "ticket_id": ticket_id,
        "updated_at": to_datetime(updated_at),
    }
    return base | {"solved_at": solved_at, "replies": replies} | durations | overrides


def user(key, updated_at, name, **overrides):
    return {"id": key, "updated_at": to_datetime(updated_at), "name": name} | overrides


def page(page_no, body, http_status=200, url=None):
    return {
        "page_no": page_no,
        "fetched_at": datetime(2024, 1, 20 + page_no % 3),
        "url": url or f"link-{page_no}",
        "http_status": http_status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def audience(audience_id, emails, organization_id=None):
    contacts = emails and [{"email": email} for email in emails]
    return {
        "audience_id": audience_id,
        "organization_id": organization_id,
        "data": contacts,
    }


def write_rows(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_log(path, entity, rows):
    """Write record versions to a change log, assigning `seq` in input order where it is missing."""
    log_rows = (
        {"seq": seq}
        | row
        | {"fetched_at": to_datetime(row.get("fetched_at", "2024-01-31"))}
        for seq, row in enumerate(rows, start=1)
    )
    write_rows(path, log_rows, DEFAULT_SCHEMA.log(entity))


def write_helpdesk(output_dir, pages=(), contact_lists=(), **logs):
    """Write all five helpdesk tables, empty by default, and return the output directory."""
    for entity, table in LOG_TABLES.items():
        write_log(output_dir / f"{table}.parquet", entity, logs.get(entity, ()))
    write_rows(output_dir / "export_pages.parquet", pages, PAGE_SCHEMA)
    write_rows(output_dir / "contact_lists.parquet", contact_lists, CONTACT_LIST_SCHEMA)
    return str(output_dir)
