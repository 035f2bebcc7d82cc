"""Read JSON files containing one object per line (NDJSON) or a single array of objects.

Keys map to feed columns by exact name. Non-string values are kept as raw JSON text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    when,
)

from spokehouse.feeds import Feed
from spokehouse.ingest.json_objects import parse_objects
from spokehouse.ingest.lines import with_line_numbers
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.ordered import SLICE_COLUMN, running_totals
from spokehouse.sources.landing import LandedFile, LandingFolder
from spokehouse.sources.scratch import materialize

WHOLE_FILE_BYTES = 8 * 1024 * 1024

WHITESPACE = " \t\r\n"

# Matches a bracket, or the text up to the next bracket outside a string. The last string may be unterminated.
_TOKEN_PATTERN = r'(?s)[\[\]{}]|(?:"(?:[^"\\]++|\\.?)*+"?|[^\[\]{}"]++)++'


def read_ndjson(
    landing: LandingFolder, files: Sequence[LandedFile], feed: Feed
) -> DataFrame:
    """Read each line that is exactly one JSON object as a record. Other non-blank lines leave gaps in the numbering."""
    lines = with_line_numbers(
        landing.lines(files).where(strip_whitespace("line_text") != "")
    )
    parsed = lines.withColumn(
        "record", parse_single_record(col("line_text"), feed)
    ).dropna(subset="record")
    return parsed.select(
        "file_path", col("line_number").alias("record_number"), *_fields(feed)
    )


def read_json_arrays(
    landing: LandingFolder,
    files: Sequence[LandedFile],
    feed: Feed,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read one record per array element. Files that are not a single array of objects produce no rows.

    Small files are parsed whole. Larger files are split into elements first, so no task has to hold an entire file
    in memory, even if it is a single line.
    """
    small_files = {
        file
        for file in files
        if file.size_bytes is not None and file.size_bytes <= whole_file_bytes
    }
    large_files = [file for file in files if file not in small_files]
    record_dfs = [_parse_whole_files(landing.whole_texts(sorted(small_files)), feed)]
    if large_files:
        record_dfs.append(
            _parse_elements(
                _split_array_elements(_tokenize(landing.stretches(large_files, "}"))),
                feed,
            )
        )
    return union_all(record_dfs)


def strip_whitespace(column: Column | str) -> Column:
    return btrim(column, lit(WHITESPACE))


def strip_bom(column: str) -> Column:
    return when(col(column).startswith("﻿"), substr(column, lit(2))).otherwise(
        col(column)
    )


def parse_single_record(text: Column, feed: Feed) -> Column:
    """Parse the text into the feed's column values. Return null unless it is exactly one JSON object."""
    parsed = array(parse_objects(concat(lit("["), text, lit("]")), feed.columns))
    return get(flatten(F.filter(parsed, lambda records: size(records) == 1)), 0)


def _fields(feed: Feed) -> list[Column]:
    return [
        expr(f"record[{index}] AS {name}") for index, name in enumerate(feed.columns)
    ]


def _parse_whole_files(file_contents: DataFrame, feed: Feed) -> DataFrame:
    parsed = file_contents.select(
        "file_path", parse_objects(strip_bom("text"), feed.columns).alias("records")
    )
    elements = parsed.select(
        "file_path", posexplode("records").alias("index", "record")
    )
    return elements.select(
        "file_path", expr("index + 1L AS record_number"), *_fields(feed)
    )


def _parse_elements(elements: DataFrame, feed: Feed) -> DataFrame:
    parsed = materialize(
        elements.withColumn("record", parse_single_record(col("text"), feed)).drop(
            "text"
        )
    )
    valid_files = (
        parsed.groupBy("file_path")
        .agg(expr("every(record IS NOT NULL) AS ok"))
        .where("ok")
    )
    return lookup_join(parsed, valid_files, "file_path", "left_semi").select(
        "file_path", "record_number", *_fields(feed)
    )


def _tokenize(chunks: DataFrame) -> DataFrame:
    """Tokenize text chunks delimited by closing braces. ``step`` is each token's change in nesting depth.

    A brace can occur inside a string, so the parity of preceding quotes determines whether a chunk starts mid-string.
    """
    quote_count = regexp_count(regexp_replace("text", r"(?s)\\.", ""), lit('"'))
    with_counts = chunks.withColumn("quotes", quote_count)
    with_counts = running_totals(
        with_counts, ["file_path"], ["position"], {"quotes_so_far": "quotes"}
    )
    with_counts = with_counts.withColumn(
        "reopened", expr("int((quotes_so_far - quotes) % 2)")
    )
    exploded = posexplode(
        regexp_extract_all(
            expr("""repeat('"', reopened) || text"""), lit(_TOKEN_PATTERN), 0
        )
    )
    tokens = with_counts.select(
        "file_path",
        SLICE_COLUMN,
        "position",
        "reopened",
        exploded.alias("index", "token"),
    )
    return tokens.where(strip_whitespace("token") != "").selectExpr(
        "file_path",
        SLICE_COLUMN,
        "struct(position, index) AS position",
        "if(index = 0, substr(token, reopened + 1), token) AS token",
        "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END AS step",
    )


def _split_array_elements(tokens: DataFrame) -> DataFrame:
    """Return ``file_path``, ``record_number`` and ``text`` for each element in files of the form ``[{..}, {..}]``.

    Nesting depth is a running total over brackets. The record number is a running count of opening braces at depth 1.
    """
    tokens = running_totals(
        tokens, ["file_path"], ["position"], {"depth_after": "step"}
    )
    tokens = tokens.withColumn("depth", expr("depth_after - step"))
    outer_token = when(col("depth") == 1, strip_whitespace("token"))
    flags = {
        "opens": outer_token.eqNullSafe("{").cast("int"),
        "separates": outer_token.eqNullSafe(",").cast("int"),
    }
    tokens = materialize(tokens.withColumns(flags))
    tokens = running_totals(
        tokens,
        ["file_path"],
        ["position"],
        {"record_number": "opens", "commas": "separates"},
    )

    # Validate the outer array first, so an unclosed brace cannot collect the rest of the file into one element.
    is_valid_token = """CASE
        WHEN depth < 1 THEN token = '['
        WHEN depth > 1 THEN true
        WHEN token IN ('{', ']') THEN record_number = commas + 1
        ELSE separates = 1 AND record_number = commas
    END"""
    is_valid_array = expr(
        f"every({is_valid_token}) AND count_if(depth < 1) = 1 AND sum(step) = 0 AS ok"
    )
    valid_files = tokens.groupBy("file_path").agg(is_valid_array).where("ok")
    element_tokens = lookup_join(
        tokens.where("depth > 1 OR opens = 1"), valid_files, "file_path", "left_semi"
    )
    text = expr(
        f"array_join(sort_array(collect_list(struct({SLICE_COLUMN}, position, token))).token, '') AS text"
    )
    return element_tokens.groupBy("file_path", "record_number").agg(text)
