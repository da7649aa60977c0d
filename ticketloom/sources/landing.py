"""Landing zone readers and writers for the JSON files produced by a downloader.

Pages are stored as JSON Lines, many per file. Each line holds the raw response body and its
`page_no`, so fetch order does not depend on file names and the files are splittable.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticketloom.functions.clock import parse_utc
from ticketloom.session import configure_session
from ticketloom.sources.schemas import CONTACT_LIST_SCHEMA

# A malformed line indicates a corrupt file rather than a bad API response, so fail the job.
_READ_MODE = "FAILFAST"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_LANDED_PAGE_SCHEMA = (
    "page_no bigint, fetched_at string, url string, http_status int, body string"
)


def write_landing_json(df: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """Append pages or contact lists to a landing folder, one file per partition by default."""
    writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file)
    writer.option("timestampNTZFormat", _TIME_FORMAT).json(folder)


def read_landed_pages(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read landed pages in batch or streaming mode. `fetched_at` may be any ISO-8601 timestamp."""
    raw_df = reader.json(folder, schema=_LANDED_PAGE_SCHEMA, mode=_READ_MODE)
    return raw_df.withColumn("fetched_at", parse_utc(F.col("fetched_at")))


def scan_export_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed pages as `(page_no, fetched_at, url, http_status, body)`."""
    return read_landed_pages(configure_session(spark).read, folder)


def scan_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one successful response per file, with the same columns as `scan_export_pages`.

    `page_no` is the last number in the file name, e.g. 17 for `page-000017.json`.
    """
    file_name = F.col("_metadata.file_name")
    page_no = F.regexp_extract(file_name, r"(\d+)\D*\.json", 1).try_cast("bigint")
    page_no_error = F.raise_error(
        F.concat(F.lit("no page number in file name "), file_name)
    )
    return (
        configure_session(spark)
        .read.text(folder, wholetext=True)
        .select(
            F.coalesce(page_no, page_no_error).alias("page_no"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.col("_metadata.file_path").alias("url"),
            F.lit(200).alias("http_status"),
            F.col("value").alias("body"),
        )
    )


def scan_contact_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed audiences as `(audience_id, organization_id, data)`, one per JSON line."""
    return spark.read.json(folder, schema=CONTACT_LIST_SCHEMA, mode=_READ_MODE)


def scan_contacts(
    spark: SparkSession, folder: str, audience_id: str | None = None
) -> DataFrame:
    """Return one row per contact with its list position, optionally filtered by audience."""
    lists_df = scan_contact_lists(spark, folder)
    if audience_id is not None:
        lists_df = lists_df.where(F.col("audience_id") == audience_id)
    contacts = lists_df.select(
        "audience_id", F.posexplode("data").alias("contact_no", "contact")
    )
    return contacts.select("audience_id", "contact_no", "contact.*")
