"""Declared schemas of every table the jobs read or write.

Reading with a declared schema avoids an inference pass over the data and
keeps column types stable when a day's documents are degenerate.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAGE_HITS = StructType(
    [
        StructField("hit_id", LongType()),
        StructField("project", StringType()),
        StructField("article", StringType()),
        StructField("access", StringType()),
        StructField("agent", StringType()),
        StructField("ts", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

RAW_OBJECTS = StructType(
    [
        StructField("project", StringType()),
        StructField("kind", StringType()),
        StructField("key", StringType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

API_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("project", StringType()),
        StructField("kind", StringType()),
        StructField("request", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

INGEST_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("project", StringType()),
        StructField("date", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

BACKFILL_REQUESTS = StructType(
    [
        StructField("backfill_id", LongType()),
        StructField("project", StringType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

TABLES = {
    "page_hits": PAGE_HITS,
    "raw_objects": RAW_OBJECTS,
    "api_responses": API_RESPONSES,
    "ingest_requests": INGEST_REQUESTS,
    "backfill_requests": BACKFILL_REQUESTS,
}

# Parsed shape of a stored daily top-list document.  Leaf types follow the
# top-list service: date parts are strings, counts are 64-bit integers.
VIEWS_DOCUMENT = StructType(
    [
        StructField(
            "items",
            ArrayType(
                StructType(
                    [
                        StructField("year", StringType()),
                        StructField("month", StringType()),
                        StructField("day", StringType()),
                        StructField(
                            "articles",
                            ArrayType(
                                StructType(
                                    [
                                        StructField("article", StringType()),
                                        StructField("views", LongType()),
                                        StructField("rank", LongType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

# Category documents are parsed in two steps: the page map keeps each page as
# raw JSON text so that document order is kept and an absent field can be
# told apart from an explicit null.
CATEGORY_DOCUMENT = "struct<query:struct<normalized:array<string>,pages:map<string,string>>>"

VIEWS_FACT = StructType(
    [
        StructField("project", StringType()),
        StructField("date", StringType()),
        StructField("article", StringType()),
        StructField("views", LongType()),
        StructField("rank", LongType()),
    ]
)

CATEGORY_TABLE = StructType(
    [
        StructField("project", StringType()),
        StructField("title", StringType()),
        StructField("categories", ArrayType(StringType())),
    ]
)
