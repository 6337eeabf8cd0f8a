"""Read and parse raw accounting API responses. Each JSON page contains an array of records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    convert_timezone,
    get_json_object,
    lit,
    posexplode_outer,
    regexp_extract,
    when,
    xxhash64,
)

from duebook.functions.json_text import parse_json_member

# Read schema for each entity. Amounts and dates are read as strings, so an invalid value
# rejects its record with a reason instead of silently becoming null in a failed cast.
RECORD_SCHEMAS = {
    "Customer": """struct<
        Id: string, DisplayName: string, PrimaryEmailAddr: struct<Address: string>,
        BillAddr: struct<City: string, Country: string>, Balance: string,
        MetaData: struct<CreateTime: string>>""",
    "Invoice": """struct<
        Id: string, CustomerRef: struct<value: string>, TxnDate: string, DueDate: string,
        TotalAmt: string, Balance: string>""",
    "Payment": """struct<
        Id: string, CustomerRef: struct<value: string>, TxnDate: string, TotalAmt: string,
        PaymentMethodRef: struct<name: string>>""",
}
# Identifying fields that can be read for any entity type.
HEADER_SCHEMA = (
    "struct<Id: string, CustomerRef: struct<value: string>, TxnDate: string>"
)

# Maximum number of records the API returns per page.
MAX_PAGE_SIZE = 1000


def read_page_files(
    spark: SparkSession, extract_dir: str, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Read one extract from ``<extract_dir>/<entity>/*.json`` into the page table schema.

    ``fetched_at`` is the file's modification time and ``page_id`` is a hash of its path.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    body = col("content").cast("string")
    start_position = get_json_object(body, "$.QueryResponse.startPosition").try_cast(
        "int"
    )
    filename_position = regexp_extract("path", r"(\d+)\.json$", 1).try_cast("int")
    fetched_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return reader.load(extract_dir).select(
        xxhash64("path").alias("page_id"),
        xxhash64(lit(extract_dir)).alias("extract_id"),
        regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("entity"),
        # Empty and unparseable pages have no start position, so fall back to the file name's numeric suffix.
        coalesce(start_position, filename_position).alias("start_position"),
        lit(page_size).alias("page_size"),
        fetched_at.alias("fetched_at"),
        body.alias("body"),
    )


def parse_pages(
    pages_df: DataFrame, schemas: Mapping[str, str] = RECORD_SCHEMAS
) -> DataFrame:
    """Parse pages for the entities in ``schemas``, adding ``is_readable`` and ``records`` columns.

    A page is readable if its body is well-formed JSON with a QueryResponse object. Parsing is all-or-nothing,
    so a truncated body never yields partial results. ``records`` is that object's array for the page's
    entity, or an empty array. Each element holds the record in a field named after the entity.
    """
    response_schema = ", ".join(
        f"{entity}: array<{record_schema}>" for entity, record_schema in schemas.items()
    )
    entity_arrays = [
        coalesce(
            when(col("entity") == entity, col(f"response.{entity}")), array()
        ).alias(entity)
        for entity in schemas
    ]
    return (
        pages_df.filter(col("entity").isin(*schemas))
        .withColumn(
            "response",
            parse_json_member(
                col("body"), "QueryResponse", f"struct<{response_schema}>"
            ),
        )
        .withColumns(
            {
                "is_readable": col("response").isNotNull(),
                "records": arrays_zip(*entity_arrays),
            }
        )
        .drop("response")
    )


def explode_page_records(
    pages_df: DataFrame, schemas: Mapping[str, str] = RECORD_SCHEMAS
) -> DataFrame:
    """Explode pages into one row per record, with the record in a column named after its entity.

    ``record_pos`` is the 1-based position within the page. A page with no records produces one row
    with a null ``record_pos`` so that it can still be reported.
    """
    return (
        parse_pages(pages_df, schemas)
        .withColumn("unreadable_body", when(~col("is_readable"), col("body")))
        .drop("body")
        .select("*", posexplode_outer("records").alias("index", "record"))
        .select("*", "record.*", (col("index") + 1).alias("record_pos"))
        .drop("records", "record", "index")
    )


def extract_record_headers(pages_df: DataFrame) -> DataFrame:
    """Return the raw identifying fields of each record from :func:`explode_page_records`.

    Repeated pages are deduplicated after parsing, when rows are narrow, to avoid shuffling page bodies.
    """
    header = coalesce(*RECORD_SCHEMAS)
    records_df = explode_page_records(
        pages_df, dict.fromkeys(RECORD_SCHEMAS, HEADER_SCHEMA)
    )
    return records_df.select(
        "page_id",
        "record_pos",
        "entity",
        (col("start_position").cast("bigint") + col("record_pos") - 1).alias(
            "source_position"
        ),
        header["Id"].alias("record_id"),
        header["CustomerRef"]["value"].alias("customer_ref"),
        header["TxnDate"].alias("txn_date_text"),
        "is_readable",
    ).distinct()
