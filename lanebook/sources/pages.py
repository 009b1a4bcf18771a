"""Readers and parsers for raw responses from the vendor's order and stock list endpoints.

A page is a row with a ``body`` that should be the JSON envelope ``{code, data: {total, list, data}}``.
Throttling, expired sessions and dropped connections make many pages unusable; these yield no entries and
never fail a job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.functions.json_text import (
    STRING_MARKER,
    is_complete_object,
    mark_strings,
    marked_type,
    parse_document,
)
from lanebook.functions.numbers import to_integer
from lanebook.operators.keyed import join_null_safe
from lanebook.schemas import LONG, RAW_ORDER, RAW_STOCK_ENTRY, TEXT, build_schema
from lanebook.sources.parallelism import (
    MIB,
    with_pushdown_barrier,
    repartition_if_needed,
)

# Response code for an expired session.
SESSION_EXPIRED_CODE = "S9999"

# Entries are kept as strings and parsed individually, so a malformed value affects one entry, not the whole page.
_ENVELOPE_SCHEMA_TEMPLATE = "{0}code string, {0}data struct<{0}total: string, {0}list: array<string>, {0}data: array<string>>"
ENVELOPE_SCHEMA = _ENVELOPE_SCHEMA_TEMPLATE.format("")

# Target size of a bundle of responses. Bundling amortizes the fixed cost of creating, committing and listing a file.
BUNDLE_BYTES = 4 * MIB

_BUNDLE_PATH_PATTERN = r"/bundle=\d+/[^/]+$"
_PAGE_POSITION_COLUMNS = ["request_id", "page_no", "page_id"]
_BUNDLE_LINE_SCHEMA = build_schema(
    request_id=LONG, page_no=LONG, page_id=LONG, body=TEXT
)
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}

# Extracts a page's entries from the ``data`` field of its envelope.
EntryExtractor = Callable[[Column], Column]


def order_entries(content: Column) -> Column:
    return content["data"]


def stock_entries(content: Column) -> Column:
    """Return the stock entries from ``list``, falling back to ``data``. The vendor may use either field."""
    return F.when(F.size(content["list"]) > 0, content["list"]).otherwise(
        content["data"]
    )


def scan_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read response files at ``batch_seq=<n>/request_id=<n>/page_no=<n>/page_id=<n>/*.json`` as pages.

    A refresh with one fetch window may omit ``request_id``. ``page_id`` is the ingestion sequence number, which
    distinguishes retries of a page; if it is missing, the order is derived from the refresh, window and page number.

    The directory may also contain response bundles at ``batch_seq=<n>/bundle=<n>/*.json``. Each bundle line is a
    JSON object with ``request_id``, ``page_no``, ``page_id`` and the response as the string ``body``. A corrupt line
    raises an error, because its response cannot be identified.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{json,txt}"
    )
    batch_seq = _extract_partition_value("batch_seq")
    request_id = F.zeroifnull("request_id")
    page_no = F.col("page_no")
    in_range = (
        batch_seq.between(0, 2**21 - 1)
        & request_id.between(0, 2**28 - 1)
        & page_no.between(0, 2**14 - 1)
    )
    derived_page_id = F.when(
        in_range, (batch_seq * 2**28 + request_id) * 2**14 + page_no
    )
    ordering_error = F.raise_error(
        F.concat(F.lit("cannot tell the landing order of "), "file_path")
    )
    return _extract_responses(files_df).select(
        F.coalesce("page_id", derived_page_id, ordering_error).alias("page_id"),
        batch_seq.alias("batch_seq"),
        F.col("file_modification_time").alias("fetched_at"),
        page_no.cast("int").alias("page_no"),
        "body",
        request_id.alias("request_id"),
    )


def _extract_partition_value(column_name: str) -> Column:
    return F.regexp_extract("file_path", rf".*/{column_name}=(-?\d+)/", 1).try_cast(
        LONG
    )


def _extract_responses(files_df: DataFrame) -> DataFrame:
    """Explode whole files into one row per response, with position columns from the bundle line or the file path."""
    metadata_cols = ["file_path", "file_modification_time"]
    is_bundle = F.col("file_path").rlike(_BUNDLE_PATH_PATTERN)
    response_texts = F.when(
        is_bundle, F.array_remove(F.split("value", "\n"), "")
    ).otherwise(F.array("value"))
    single_response = F.struct(
        *[
            _extract_partition_value(name).alias(name)
            for name in _PAGE_POSITION_COLUMNS
        ],
        F.col("text").alias("body"),
    )
    response = F.when(
        is_bundle, F.from_json("text", _BUNDLE_LINE_SCHEMA, _STRICT_JSON_OPTIONS)
    ).otherwise(single_response)
    return (
        files_df.select("value", *[f"_metadata.{name}" for name in metadata_cols])
        .select(*metadata_cols, F.explode(response_texts).alias("text"))
        .select(*metadata_cols, with_pushdown_barrier(response).alias("response"))
        .select(*metadata_cols, "response.*")
    )


def unpack_pages(
    pages_df: DataFrame, folder: str, bundle_bytes: int = BUNDLE_BYTES
) -> None:
    """Append archived responses to ``folder`` as unparsed bundles that ``scan_page_files`` can read."""
    # Match how a body reads back from a standalone text file: never null, and with a trailing newline.
    responses_df = pages_df.withColumn("body", F.concat_ws("", "body", F.lit("\n")))
    num_bundles = F.ceil(F.sum(F.octet_length("body")) / bundle_bytes)
    bundle_counts_df = responses_df.groupBy("batch_seq").agg(
        num_bundles.alias("bundles")
    )
    bundle_id = F.pmod(F.xxhash64(*_PAGE_POSITION_COLUMNS), F.col("bundles"))
    (
        join_null_safe(responses_df, F.broadcast(bundle_counts_df), ["batch_seq"])
        .select("batch_seq", bundle_id.alias("bundle"), *_BUNDLE_LINE_SCHEMA.names)
        .repartition("batch_seq", "bundle")
        .write.mode("append")
        .partitionBy("batch_seq", "bundle")
        .json(folder)
    )


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's envelope, adding its data as ``content`` or the reason it is unreadable as ``problem``."""
    error_reason = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("envelope"), "not_json")
        .when(F.col("envelope.code") == SESSION_EXPIRED_CODE, "session_expired")
    )
    parsed_df = repartition_if_needed(pages_df, "page_id").withColumn(
        "envelope",
        with_pushdown_barrier(parse_document(F.col("body"), ENVELOPE_SCHEMA)),
    )
    content = F.when(error_reason.isNull(), F.col("envelope.data"))
    return parsed_df.withColumns({"problem": error_reason, "content": content}).drop(
        "envelope"
    )


def parse_order_pages(pages_df: DataFrame) -> DataFrame:
    """Return all raw orders, including duplicates, with their page and position, plus one row per unreadable page."""
    return _parse_pages(pages_df, order_entries, F.from_json("entry", RAW_ORDER))


def parse_stock_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into stock entries, in the same way as ``parse_order_pages``."""
    raw_df = _parse_pages(
        pages_df, stock_entries, F.from_json("entry", RAW_STOCK_ENTRY)
    ).drop("page_no", "request_id")
    return raw_df.withColumns({"kcsl": to_integer("kcsl"), "kcrl": to_integer("kcrl")})


def select_parsed_entries(parsed_df: DataFrame) -> DataFrame:
    """Return only the entry rows from parsed pages."""
    return parsed_df.filter(F.isnotnull("row_no")).drop("problem", "body")


def select_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable pages to quarantine, with their ``body`` and ``problem``."""
    return parsed_df.filter(F.isnotnull("problem")).select(
        "page_id", "batch_seq", "problem", "body"
    )


def infer_entry_schemas(
    pages_df: DataFrame, extract_entries: EntryExtractor
) -> DataFrame:
    """Return the ``batch_seq``, field names (``fields``) and JSON ``types`` of each entry that is a JSON object."""
    marked_envelope = F.from_json(
        mark_strings(F.col("body")), _ENVELOPE_SCHEMA_TEMPLATE.format(STRING_MARKER)
    )
    envelope = F.when(is_complete_object(F.col("body")), marked_envelope).cast(
        f"struct<{ENVELOPE_SCHEMA}>"
    )
    parsed_df = repartition_if_needed(pages_df, "page_id").withColumn(
        "envelope", with_pushdown_barrier(envelope)
    )
    readable_df = parsed_df.filter(
        ~F.col("envelope.code").eqNullSafe(STRING_MARKER + SESSION_EXPIRED_CODE)
    )
    entries_df = readable_df.select(
        "batch_seq", F.explode(extract_entries(F.col("envelope.data"))).alias("entry")
    )
    members = with_pushdown_barrier(F.from_json("entry", "map<string, string>")).alias(
        "members"
    )
    return (
        entries_df.filter(F.col("entry").startswith("{"))
        .select("batch_seq", members)
        .select(
            "batch_seq",
            F.transform(
                F.map_keys("members"), lambda name: F.substr(name, F.lit(2))
            ).alias("fields"),
            F.transform(F.map_values("members"), marked_type).alias("types"),
        )
    )


def _parse_pages(
    pages_df: DataFrame, extract_entries: EntryExtractor, parsed_entry: Column
) -> DataFrame:
    """Explode pages into parsed entries and error rows, decoding each body only once."""
    position_cols = [
        name
        for name in ("batch_seq", "page_no", "request_id")
        if name in pages_df.columns
    ]
    exploded_entries = F.posexplode_outer(extract_entries(F.col("content"))).alias(
        "row_no", "entry"
    )
    unreadable_body = F.when(F.isnotnull("problem"), F.col("body"))
    entries_df = (
        decode_pages(pages_df)
        .withColumn("body", unreadable_body)
        .select("page_id", *position_cols, "problem", "body", exploded_entries)
    )
    return entries_df.withColumn("fields", parsed_entry).select(
        "page_id", "row_no", *position_cols, "fields.*", "problem", "body"
    )
