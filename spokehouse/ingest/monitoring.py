"""Reports on landed files, load status and rejected records.

The reports take a DataFrame of lines with ``file_path``, ``line_no`` and ``line_text``, read either from the landing
folder's line archive or from the folder itself via ``read_landed_lines``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    translate,
    when,
)

from spokehouse.feeds import FEEDS, FILE_NAME, LOADED_AT, RENTALS, Layer
from spokehouse.ingest.csv_records import IS_NOT_EMPTY, with_rejection_reason
from spokehouse.ingest.json_records import (
    WHITESPACE,
    parse_single_record,
    strip_whitespace,
    strip_bom,
)
from spokehouse.ingest.lines import with_line_numbers
from spokehouse.ingest.loaders import (
    CSV_LOADERS,
    RENTAL_JSON_ARRAY,
    RENTAL_NDJSON,
    CsvLoader,
    Loader,
    get_loaded_files,
)
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.landing import LandingFolder, iter_file_batches
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import TableSpec, Warehouse

QUARANTINE_TABLE = TableSpec(
    "audit/refused_records",
    "file_path string, line_no bigint, entity string, reason string, line_text string",
)


def loader_name(loaders: Sequence[Loader] = CSV_LOADERS) -> Column:
    """Return the feed name of the loader matching ``file_path``, or null if none match."""
    return coalesce(
        *(when(loader.takes("file_path"), loader.feed.name) for loader in loaders)
    )


def read_landed_lines(
    landing: LandingFolder,
    loaders: Sequence[Loader],
    unless_in: Warehouse | None = None,
) -> DataFrame:
    """Read the lines of files matching ``loaders``, skipping files already loaded into the ``unless_in`` warehouse."""

    def list_files(loader: Loader) -> DataFrame:
        files = landing.listing(loader.feed.folder, loader.suffix)
        return (
            files.join(
                get_loaded_files(unless_in, loader.feed), "file_path", "left_anti"
            )
            if unless_in
            else files
        )

    batches = [
        with_line_numbers(landing.lines(files))
        for files in iter_file_batches(union_all(map(list_files, loaders)))
    ]
    return union_all(
        batches or [with_line_numbers(landing.lines([]))]
    ).withColumnRenamed("line_number", "line_no")


def summarize_landed_files(lines: DataFrame) -> DataFrame:
    """Return each landed file's size, line count, landing time and matching loader."""
    files = lines.groupBy("file_path").agg(
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        count("*").alias("line_count"),
        F.max("landed_at").alias("landed_at"),
    )
    return files.withColumn("loader", loader_name())


def get_load_status(
    lines: DataFrame, raw_layer: Layer, loaders: Sequence[Loader] = CSV_LOADERS
) -> DataFrame:
    """Return the status, load statistics and pending line count for each loaded or pending file."""
    loaded_rows = union_all(
        raw_layer.of(feed).selectExpr(
            f"'{feed.name}' AS entity", f"{FILE_NAME} AS file_path", LOADED_AT
        )
        for feed in FEEDS
    )
    loads = loaded_rows.groupBy("entity", "file_path", LOADED_AT).agg(
        count("*").alias("row_count")
    )
    landed_files = lines.groupBy("file_path").agg(count("*").alias("line_count"))
    eligible_files = landed_files.withColumn("entity", loader_name(loaders)).dropna(
        subset="entity"
    )
    return (
        union_all([loads, eligible_files])
        .groupBy("entity", "file_path")
        .agg(
            expr("if(count(row_count) > 0, 'LOADED', 'PENDING') AS status"),
            expr("coalesce(sum(row_count), 0) AS rows_loaded"),
            count("row_count").alias("load_count"),
            F.max(LOADED_AT).alias("last_loaded_at"),
            expr("if(count(row_count) > 0, 0, sum(line_count)) AS pending_lines"),
        )
    )


def refused_records(lines: DataFrame) -> DataFrame:
    """Return the records rejected by the CSV loaders, with their original text and rejection reason."""

    def get_rejected_records(loader: CsvLoader) -> DataFrame:
        non_empty_lines = lines.where(loader.takes("file_path")).where(IS_NOT_EMPTY)
        headers = non_empty_lines.groupBy("file_path").agg(
            F.min("line_no").alias("line_no")
        )
        records = lookup_join(
            non_empty_lines, headers, ["file_path", "line_no"], "left_anti"
        )
        rejected = with_rejection_reason(
            records, loader.feed, loader.all_or_nothing
        ).where("reason IS NOT NULL")
        return rejected.withColumn("entity", lit(loader.feed.name))

    return union_all(map(get_rejected_records, CSV_LOADERS)).to(QUARANTINE_TABLE.schema)


def validate_json_files(
    lines: DataFrame, landing: LandingFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each JSON file's ``status``, ``rows_loaded`` and ``lines_refused``, and the rejected lines to quarantine.

    ``lines`` must match the files in ``landing``. NDJSON is rejected per line; a malformed array is rejected in full.
    """
    text = when(col("line_no") == 1, strip_bom("line_text")).otherwise(col("line_text"))
    ndjson = lines.where(RENTAL_NDJSON.takes("file_path")).withColumn(
        "loads", parse_single_record(text, RENTALS).isNotNull()
    )
    is_malformed = ~col("loads") & (strip_whitespace(text) != "")
    ndjson = materialize(
        ndjson.withColumn("line_text", when(is_malformed, col("line_text")))
    )
    ndjson_stats = ndjson.groupBy("file_path").agg(
        count_if("loads").alias("rows_loaded"),
        count("line_text").alias("lines_refused"),
    )

    array_lines = lines.where(RENTAL_JSON_ARRAY.takes("file_path"))
    batches = iter_file_batches(
        landing.listing(RENTALS.folder, RENTAL_JSON_ARRAY.suffix)
    )
    element_counts = [
        materialize(RENTAL_JSON_ARRAY.read(landing, files).groupBy("file_path").count())
        for files in batches
    ]
    stripped_lines = array_lines.withColumns(
        {"bare": translate(text, WHITESPACE, ""), "count": lit(0)}
    )
    is_empty_array = """sum(length(bare)) = 2
        AND max(if(bare IN ('[', '[]'), line_no, NULL)) <= max(if(bare IN (']', '[]'), line_no, NULL))"""
    array_stats = (
        union_all([stripped_lines, *element_counts])
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("rows_loaded"),
            expr(
                f"if(sum(count) > 0 OR ({is_empty_array}), 0, count(line_no)) AS lines_refused"
            ),
        )
    )

    status = "if(lines_refused > 0, if(rows_loaded > 0, 'PARTIAL', 'REJECTED'), if(rows_loaded > 0, 'LOADED', 'EMPTY'))"
    files = materialize(
        ndjson_stats.unionByName(array_stats).withColumn("status", expr(status))
    )
    rejected_array_lines = lookup_join(
        array_lines, files.where("status = 'REJECTED'"), "file_path", "left_semi"
    )
    rejected_by_reason = {
        "MALFORMED": ndjson.dropna(subset="line_text"),
        "FILE_REJECTED": rejected_array_lines,
    }
    quarantine = union_all(
        df.withColumn("reason", lit(reason))
        for reason, df in rejected_by_reason.items()
    )
    return files, quarantine.withColumn("entity", lit(RENTALS.name)).to(
        QUARANTINE_TABLE.schema
    )


def build_json_report(files: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Return one row per JSON file and one per malformed NDJSON line, each with file-level totals."""
    malformed_lines = rejected_lines.where("reason = 'MALFORMED'").withColumnRenamed(
        "reason", "status"
    )
    report = union_all(
        [files, lookup_join(malformed_lines, files.drop("status"), "file_path")]
    )
    return report.select(
        "file_path", "line_no", "status", "rows_loaded", "lines_refused", "line_text"
    )
