"""Legacy raw store format: one JSON document per file, mapping order keys to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.functions.clock import parse_date
from lanebook.functions.json_text import is_complete_object, parse_document
from lanebook.functions.text import percent_decode
from lanebook.operators.keyed import last_per_key
from lanebook.schemas import RAW_ORDER
from lanebook.sources.parallelism import with_pushdown_barrier, repartition_if_needed

DOCUMENT_SCHEMA = "orders map<string, string>, fetched_through string"


def scan_store_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``body`` of each JSON file in ``folder``."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return files_df.select(
        percent_decode("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
    )


def find_malformed_store_files(files_df: DataFrame) -> DataFrame:
    """Return the names of files whose body is not a single complete JSON object."""
    checked_df = repartition_if_needed(files_df, "file_name").withColumn(
        "readable", with_pushdown_barrier(is_complete_object(F.col("body")))
    )
    return checked_df.filter(~F.col("readable")).select("file_name")


def merge_store_files(files_df: DataFrame) -> DataFrame:
    """Merge overlapping snapshots into one raw store, keeping the most recently fetched version of each order."""
    document = with_pushdown_barrier(parse_document(F.col("body"), DOCUMENT_SCHEMA))
    documents_df = repartition_if_needed(files_df, "file_name").withColumn(
        "document", document
    )
    order_versions_df = documents_df.select(
        "file_name",
        parse_date(F.col("document.fetched_through")).alias("fetched_through"),
        F.posexplode("document.orders").alias("position", "order_key", "order"),
    )
    latest_df = last_per_key(
        order_versions_df, ["order_key"], ["fetched_through", "file_name", "position"]
    )
    parsed_df = latest_df.withColumn("order", F.from_json("order", RAW_ORDER))
    return parsed_df.select("order_key", "order.*", "fetched_through")
