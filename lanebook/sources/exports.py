"""CSV spreadsheet exports: a title line, a header line, then records with 22 positional fields.

An export directory may contain plain files and exports that ``unpack_exports`` restored from a table of
lines. Restored exports are written in chunks, ``piece=<first line>@<label>/``, so that no task has to write
a whole export. Labels have a fixed length regardless of the file name; the ``_names`` table maps them to names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lanebook.functions.text import percent_decode
from lanebook.schemas import (
    EXPORT_FIELDS,
    EXPORT_LINES,
    EXPORT_RECORD,
    LONG,
    TEXT,
    build_schema,
)
from lanebook.sources.inputs import create_empty_df
from lanebook.sources.parallelism import with_pushdown_barrier, repartition_if_needed
from lanebook.sources.positions import block_columns, add_row_numbers
from lanebook.sources.storage import StoragePath

# File name prefix and suffix of an order export, and the line numbers of its title and header.
NAME_PREFIX = "Order+Details"
NAME_SUFFIX = ".csv"
HEADER_LINES = (1, 2)

LINES_PER_CHUNK = 100_000

_EXPORTS_GLOB = f"{{{NAME_PREFIX}*{NAME_SUFFIX},piece=*@export-*}}"
_CHUNK_PATH_PATTERN = r"/piece=(-?\d+)@([^/]+)/part-[^/]+$"
_CHUNK_NAMES_SCHEMA = build_schema(label=TEXT, piece_name=TEXT)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_FIELDS) - 1}}}\z"
)


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse the order exports in a table of lines into raw records, reading empty fields as null."""
    return select_valid_records(
        classify_lines(
            repartition_if_needed(_filter_data_lines(lines), "source_file", "line_no")
        )
    )


def classify_lines(
    lines: DataFrame, fields: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Parse well-formed lines into a ``record`` struct of ``fields``. Only unparsed lines keep ``line_text``."""
    line_text = F.col("line_text")
    parsed_record = F.when(
        _is_record(line_text),
        F.from_csv(line_text, EXPORT_RECORD.simpleString(), {"escape": '"'}),
    )
    projected_record = F.when(
        F.isnotnull("record"), F.struct(*[f"record.{name}" for name in fields])
    )
    classified_df = lines.withColumn("record", with_pushdown_barrier(parsed_record))
    return classified_df.withColumns(
        {"record": projected_record, "line_text": F.when(F.isnull("record"), line_text)}
    )


def select_valid_records(classified_df: DataFrame) -> DataFrame:
    """Return the parsed records from classified order export lines."""
    return (
        _filter_data_lines(classified_df)
        .filter(F.isnotnull("record"))
        .select("source_file", "line_no", "record.*")
    )


def select_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return non-blank data lines that failed to parse because of a wrong field count or an unclosed quote."""
    return (
        _filter_data_lines(classified_df)
        .filter(F.col("line_text") != "")
        .drop("record")
    )


def _is_record(text: Column) -> Column:
    """Check for a valid CSV record. Most lines are unquoted, so count commas: several times faster than the regex."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.when(text.contains('"'), text.rlike(_RECORD_PATTERN)).otherwise(
        comma_count == len(EXPORT_FIELDS) - 1
    )


def _is_export() -> Column:
    return F.col("source_file").startswith(NAME_PREFIX) & F.col("source_file").endswith(
        NAME_SUFFIX
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_export() & ~F.col("line_no").isin(*HEADER_LINES))


def scan_exports(
    spark: SparkSession, folder: str, fields: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Read order exports as classified, numbered lines. Raise ``FileNotFoundError`` if ``folder`` has no exports."""
    if StoragePath(spark, folder).last_name(_EXPORTS_GLOB) is None:
        raise FileNotFoundError(f"no {NAME_PREFIX}*{NAME_SUFFIX} files in {folder}")
    return number_lines(
        _read_text(spark.read, StoragePath(spark, folder)), folder, fields
    )


def read_exports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the exports that land in ``folder``. Pass each micro-batch to ``number_lines``."""
    return _read_text(spark.readStream, StoragePath(spark, folder))


def _read_text(
    reader: DataFrameReader | DataStreamReader, folder: StoragePath
) -> DataFrame:
    # Read as text, not as CSV: the CSV reader drops blank lines, and a title line may be blank.
    text_df = reader.schema("value string").text(
        (folder / _EXPORTS_GLOB).uri, lineSep="\n"
    )
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(line_without_cr.alias("line_text"), *block_columns())


def number_lines(
    text_df: DataFrame, folder: str, fields: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Classify raw export lines and add their source file name and line number, scanning the files only once."""
    names_path = StoragePath(text_df.sparkSession, folder) / "_names"
    names_df = (
        names_path.spark.read.schema(_CHUNK_NAMES_SCHEMA).parquet(names_path.uri)
        if names_path.exists()
        else create_empty_df(names_path.spark, _CHUNK_NAMES_SCHEMA)
    )

    def add_source_columns(blocks_df: DataFrame) -> DataFrame:
        first_line = F.regexp_extract("file_path", _CHUNK_PATH_PATTERN, 1).try_cast(
            LONG
        )
        file_name = percent_decode(F.substring_index("file_path", "/", -1))
        labelled_df = blocks_df.withColumn(
            "label", F.regexp_extract("file_path", _CHUNK_PATH_PATTERN, 2)
        )
        return labelled_df.join(names_df.distinct(), "label", "left").withColumns(
            {
                "source_file": F.coalesce("piece_name", file_name),
                "lines_before": F.coalesce(first_line - 1, F.lit(0)),
            }
        )

    numbered_df = add_row_numbers(
        classify_lines(text_df, fields),
        "position",
        per_file=True,
        describe=add_source_columns,
    )
    line_no = F.col("lines_before") + F.col("position")
    return numbered_df.withColumn("line_no", line_no).select(
        *EXPORT_LINES.names, "record"
    )


def unpack_exports(
    lines: DataFrame, folder: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Append the exports in a table of lines to ``folder`` in chunks. Missing line numbers become blank lines."""
    label = F.concat(
        F.when(_is_export(), "export-").otherwise("other-"), F.sha1("source_file")
    )
    names_df = (
        lines.select("source_file")
        .distinct()
        .select(label, "source_file")
        .toDF(*_CHUNK_NAMES_SCHEMA.names)
    )
    names_df.write.mode("append").parquet(
        (StoragePath(lines.sparkSession, folder) / "_names").uri
    )

    line_no = F.col("line_no")
    chunk_window = Window.partitionBy(
        "source_file", line_no - F.pmod(line_no, piece_lines)
    ).orderBy(line_no)
    chunk_id = F.concat_ws("@", F.min(line_no).over(chunk_window), label)
    gap_size = F.zeroifnull(line_no - F.lag(line_no).over(chunk_window) - 1).cast("int")
    (
        lines.withColumns(
            {
                "piece": chunk_id,
                "value": F.concat(
                    F.repeat(F.lit("\r\n"), gap_size), _validate_single_line()
                ),
            }
        )
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "value")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("piece")
        .text(folder, lineSep="\r\n")
    )


def _validate_single_line() -> Column:
    error_message = F.format_string(
        "line %d of %s holds a line break", "line_no", "source_file"
    )
    return F.when(
        F.col("line_text").contains("\n"), F.raise_error(error_message)
    ).otherwise(F.col("line_text"))
