"""Audits of the raw export for pagination gaps and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.config import ENTITY_KEYS
from ticketloom.functions.json_text import json_type
from ticketloom.functions.measures import percentage
from ticketloom.operators.ordered import min_after, scan, sum_after
from ticketloom.operators.pages import VERDICT_OK, judge_pages
from ticketloom.operators.skew import with_group_aggregates


def export_cursor_audit(pages: DataFrame) -> DataFrame:
    """Classify each valid page's `next_page` link as 'end', 'stuck', 'followed' or 'gap'.

    Requests for a URL and the pages that link to it are sorted together by page number. This
    avoids a self-join, which would multiply rows for URLs retried or returned many times.
    """
    is_valid = F.col("usable")
    next_page = F.col("next_page")
    request = F.struct(F.col("url").alias("address"), F.lit(False).alias("points"))
    link = F.struct(next_page.alias("address"), F.lit(True).alias("points"))
    events = (
        judge_pages(pages)
        .select(
            "page_no",
            "url",
            "next_page",
            (F.col("verdict") == VERDICT_OK).alias("usable"),
        )
        .select(
            "page_no",
            "usable",
            (next_page == F.col("url")).alias("stuck"),
            F.inline(
                F.when(is_valid, F.array(request, link)).otherwise(F.array(request))
            ),
        )
    )
    is_request = ~F.col("points")
    links = scan(
        events,
        ["address"],
        ["page_no", "points"],
        answer=min_after(F.when(is_request & is_valid, F.col("page_no"))),
        failures=sum_after((is_request & ~is_valid).cast("int")),
    ).where("points")

    link_state = (
        F.when(F.coalesce("address", F.lit("")) == "", "end")
        .when(F.col("stuck"), "stuck")
        .when(F.col("answer").isNotNull(), "followed")
        .otherwise("gap")
    )
    failed_fetches = F.when(
        link_state.isin("followed", "gap"), F.col("failures")
    ).otherwise(0)
    return links.select(
        "page_no",
        F.col("address").alias("next_page"),
        link_state.alias("link_state"),
        F.when(link_state == "followed", F.col("answer")).alias("next_page_no"),
        failed_fetches.alias("failed_fetches"),
    )


def profile_export_fields(pages: DataFrame) -> DataFrame:
    """Profile the records' top-level fields and their JSON types, including undeclared fields."""
    classified_pages = judge_pages(pages, dict.fromkeys(ENTITY_KEYS, "variant"))
    record_arrays = [
        F.array_compact(
            F.transform(entity, lambda record: record.try_cast("map<string,variant>"))
        )
        for entity in ENTITY_KEYS
    ]
    by_entity = F.map_from_arrays(F.lit(list(ENTITY_KEYS)), F.array(*record_arrays))
    fields = (
        classified_pages.select(
            "page_no", F.explode(by_entity).alias("entity", "records")
        )
        .select("page_no", "entity", F.explode("records").alias("record"))
        .select("page_no", "entity", F.posexplode_outer("record"))
    )
    counts = fields.groupBy(
        "entity",
        F.col("key").alias("member_name"),
        json_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("records_begun"),
        F.min("page_no").alias("first_page_no"),
        F.max("page_no").alias("last_page_no"),
    )
    with_totals = with_group_aggregates(
        counts, ["entity"], ["member_name"], total=F.sum("records_begun")
    )
    share = percentage(F.col("records"), F.col("total")).alias("share_percentage")
    return with_totals.where(F.col("member_name").isNotNull()).select(
        "entity",
        "member_name",
        "json_type",
        "records",
        share,
        "first_page_no",
        "last_page_no",
    )
