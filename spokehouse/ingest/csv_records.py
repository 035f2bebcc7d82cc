"""Read CSV files with a header and one record per line, mapping fields to feed columns by position.

Spark's CSV source silently repairs invalid quoting, and detects a wrong field count only when every column is
read. Files are therefore read as text, each line is validated against the CSV grammar, and valid lines are
parsed with ``from_csv``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, when

from spokehouse.feeds import Feed
from spokehouse.ingest.lines import with_line_numbers
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.landing import LandedFile, LandingFolder

IS_NOT_EMPTY = r"line_text NOT IN ('', '\r')"

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'

# No field can be a newline, so with this nullValue only unquoted empty fields are null and "" stays an empty string.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "nullValue": "\n"}


def is_well_formed(feed: Feed) -> Column:
    """Check that ``line_text`` has the feed's expected field count and valid quoting."""
    return col("line_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(feed.columns) - 1}}}\r?\z"
    )


def with_rejection_reason(
    records: DataFrame, feed: Feed, all_or_nothing: bool
) -> DataFrame:
    """Add a ``reason`` column with the rejection reason, or null for accepted records.

    With ``all_or_nothing``, one malformed record causes the entire file to be rejected.
    """
    is_malformed = ~is_well_formed(feed)
    if not all_or_nothing:
        return records.withColumn("reason", when(is_malformed, "MALFORMED"))
    rejected_files = (
        records.where(is_malformed)
        .selectExpr("file_path", "'FILE_REJECTED' AS reason")
        .distinct()
    )
    reason = when(is_malformed, "MALFORMED").otherwise(col("reason"))
    return lookup_join(records, rejected_files, "file_path").withColumn(
        "reason", reason
    )


def read_csv(
    landing: LandingFolder,
    files: Sequence[LandedFile],
    feed: Feed,
    all_or_nothing: bool,
) -> DataFrame:
    """Return accepted records with ``file_path`` and ``record_number``. Rejected records leave gaps in the numbering."""
    records = with_line_numbers(landing.lines(files).where(IS_NOT_EMPTY)).where(
        "line_number > 1"
    )
    accepted = with_rejection_reason(records, feed, all_or_nothing).where(
        "reason IS NULL"
    )
    text = expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )
    parsed = accepted.withColumn(
        "record", from_csv(text, feed.record_schema, _CSV_OPTIONS)
    )
    return parsed.selectExpr(
        "file_path", "line_number - 1 AS record_number", "record.*"
    )
