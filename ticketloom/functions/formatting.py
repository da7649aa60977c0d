"""Format numbers, periods and HTML tables for display in reports."""

import html
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed wording and styling of the report.
NOT_RATED = "Not Rated"
SUBJECT_FORMAT = "Support Team Metrics (%s - %s)"
PERIOD_FORMAT = "%s to %s"
TABLE_CLASSES = "table table-striped"

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_percentage(value: Column) -> Column:
    """Format `value` with two decimals and a percent sign, or as 'Not Rated' if null."""
    return F.coalesce(
        F.concat(_format_two_decimals(value), F.lit("%")), F.lit(NOT_RATED)
    )


def format_hours(value: Column) -> Column:
    """Format `value` with two decimals, or as 'Not Rated' if null."""
    return F.coalesce(_format_two_decimals(value), F.lit(NOT_RATED))


def _format_two_decimals(value: Column) -> Column:
    """Format a double by rounding its exact binary value half-even: 0.125 -> 0.12, 2.675 -> 2.67.

    Spark's alternatives round the shortest decimal representation and differ on such values.
    """
    return F.call_function("format_number", value, F.lit("0.00"))


def period_labels(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the report's subject line and period label."""
    dates = [timestamp.cast("date").cast("string") for timestamp in (start, end)]
    return F.format_string(SUBJECT_FORMAT, *dates), F.format_string(
        PERIOD_FORMAT, *dates
    )


def escape_html(text: Column) -> Column:
    """Escape `text` for use as HTML element content."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html_rows(
    columns: Sequence[str], order_by: str, where: Column | None = None
) -> Column:
    """Aggregate a group's rows, optionally filtered by `where`, into ordered HTML table rows.

    Nulls render as empty cells. The whole group is collected into a single value, so use this on
    scorecards, not on ticket-level data.
    """
    values = F.array(*(F.col(name).cast("string") for name in columns))
    cells = F.array_join(
        F.transform(values, escape_html), "</td><td>", null_replacement=""
    )
    markup = F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>\n"))
    row = F.struct(F.col(order_by).alias("position"), markup.alias("markup"))
    rows = F.sort_array(F.collect_list(row if where is None else F.when(where, row)))
    return F.array_join(rows["markup"], "")


def html_table(headings: Sequence[str], rows: Column) -> Column:
    """Wrap `html_rows` output in a table element. With no rows, only the header is rendered."""
    header = "".join(
        f"<th>{html.escape(heading, quote=False)}</th>" for heading in headings
    )
    return F.concat_ws(
        "",
        F.lit(
            f'<table class="{TABLE_CLASSES}">\n<thead><tr>{header}</tr></thead>\n<tbody>\n'
        ),
        rows,
        F.lit("</tbody>\n</table>"),
    )
