"""List and read the files that source systems deliver to the landing folder."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.ordered import SLICE_COLUMN
from spokehouse.sources.filesystem import FileSystem, escape_glob
from spokehouse.sources.scratch import materialize, scratch_path

FILES_PER_BATCH = 10_000

# A very large file may land as a folder of the same name, with its lines split into numbered pieces.
PIECE_NAME = "piece-{:010d}"
_PIECE_SUFFIX = r"/piece-[0-9]{10}\z"

# An escaped name that is too long for a file system continues in a subfolder after this separator.
NAME_BREAK = "+/+"

_HIDDEN_NAME_PATTERN = re.compile(r"(?<![^/])[_.]")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = "file_path string, url string, size_bytes bigint"


class LandedFile(NamedTuple):
    """A file's path as recorded in lineage, its URL, and its size (None if unknown)."""

    file_path: str
    url: str
    size_bytes: int | None


class LandingFolder:
    """Lists and reads the files under ``root``, identifying each by its relative path.

    Spark's file sources skip names that start with a dot or an underscore. Such files are therefore listed
    separately and read from a copy in scratch space. Set ``escaped_names`` if the names on disk are percent-encoded,
    in which case no files are hidden.
    """

    def __init__(self, spark: SparkSession, root: str, escaped_names: bool = False):
        self.spark = spark
        self.root = root
        self.escaped_names = escaped_names
        self._files = FileSystem(spark, root)
        self._root_url = self._files.url(root).rstrip("/")

    def listing(self, folder: str, suffix: str = "") -> DataFrame:
        """Recursively list the files in ``folder`` that end in ``suffix``, with ``LandedFile`` columns."""
        location = f"{self.root}/{folder}"
        reader = (
            self.spark.read.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        visible_files = self._describe(
            reader.load([location] if self._files.exists(location) else []), suffix
        )
        return self.with_hidden_files(visible_files, folder, suffix)

    def watch(self, folder: str, suffix: str = "") -> DataFrame:
        """Return a stream that lists each visible file once, regardless of its modification time.

        Every trigger produces a micro-batch, even if empty, so that the consumer can also check for hidden files.
        """
        location = f"{self.root}/{folder}"
        self._files.make_folder(location)
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        files = self._describe(
            reader.load(location, recursiveFileLookup=True, maxFileAge="36500d"), suffix
        )
        heartbeat = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return union_all([files, heartbeat.where("value < 0").select()])

    def with_hidden_files(
        self, listing: DataFrame, folder: str, suffix: str = ""
    ) -> DataFrame:
        """Extend ``listing`` with hidden files and files inside hidden folders."""
        paths = (
            path
            for path in self._hidden_paths(f"{self.root}/{folder}")
            if path.endswith(suffix)
        )
        files = (
            LandedFile(path[len(self.root) + 1 :], self._files.url(path), None)
            for path in paths
        )
        batch_dfs = (
            self.spark.createDataFrame(batch, _FILE_SCHEMA)
            for batch in _batch_files(files)
        )
        return union_all([listing, *map(materialize, batch_dfs)])

    def lines(self, files: Sequence[LandedFile]) -> DataFrame:
        """Read each line as ``file_path`` and ``line_text``, preserving carriage returns.

        Large files are split across tasks. ``SLICE_COLUMN`` orders the splits, and lines stay in order within each.
        """
        return self._read(files, lineSep="\n").selectExpr(
            "file_path", SLICE_COLUMN, "value AS line_text"
        )

    def stretches(self, files: Sequence[LandedFile], delimiter: str) -> DataFrame:
        """Split files into chunks after each single-byte ``delimiter``.

        Returns ``file_path``, ``SLICE_COLUMN``, ``position`` and ``text``. Spark's reader drops delimiters, so they
        are added back, using the file size to detect a trailing one.
        """
        df = materialize(
            self._read(files, lineSep=delimiter).withColumn(
                "position", monotonically_increasing_id()
            )
        )
        df = df.withColumn("piece", col(f"{SLICE_COLUMN}.file_name"))
        sort_key = struct(SLICE_COLUMN, "position")
        piece_ends = df.groupBy("file_path", "piece").agg(
            F.max(sort_key).alias("last"),
            expr("sum(octet_length(value) + 1L) = max(file_size) AS is_closed"),
        )
        terminator = when(
            col("is_closed") | (sort_key != col("last")), delimiter
        ).otherwise("")
        text = concat("value", terminator).alias("text")
        return lookup_join(df, piece_ends, ["file_path", "piece"]).select(
            "file_path", SLICE_COLUMN, "position", text
        )

    def whole_texts(self, files: Sequence[LandedFile]) -> DataFrame:
        """Read whole files as ``file_path`` and ``text``. Each file must be small enough to fit in a single value."""
        return self._read(files, wholetext=True).selectExpr(
            "file_path", "value AS text"
        )

    def _read(self, files: Sequence[LandedFile], **options) -> DataFrame:
        hidden_files = {
            file
            for file in files
            if _HIDDEN_NAME_PATTERN.search(file.url, len(self._root_url))
        }
        visible_paths = [
            escape_glob(unquote(file.url)) for file in files if file not in hidden_files
        ]
        split_key = struct("_metadata.file_name", "_metadata.file_block_start").alias(
            SLICE_COLUMN
        )
        text_df = self.spark.read.text(visible_paths, **options)
        text_df = text_df.select(
            self._file_path(), split_key, "_metadata.file_size", "value"
        )
        if not hidden_files:
            return text_df
        staging = LandingFolder(
            self.spark, scratch_path(self.spark, "unhidden"), escaped_names=True
        )
        staged_files = []
        for file in hidden_files:
            name = _HIDDEN_NAME_PATTERN.sub(
                lambda match: f"%{ord(match[0]):X}", file.file_path.replace("%", "%25")
            )
            self._files.copy(
                unquote(file.url),
                staged_path := f"{staging.root}/{name.replace('+', '%2B')}",
            )
            staged_files.append(file._replace(url=staging._files.url(staged_path)))
        return text_df.union(staging._read(staged_files, **options))

    def _hidden_paths(self, location: str) -> Iterator[str]:
        glob_prefixes = (
            () if self.escaped_names else ("*/" * depth for depth in count())
        )
        for prefix in takewhile(
            lambda prefix: self._files.has_match(location, f"{prefix}*"), glob_prefixes
        ):
            for name in self._files.glob(location, f"{prefix}[_.]*"):
                if len(_HIDDEN_NAME_PATTERN.findall(name)) == 1:
                    yield from self._files.files_under(f"{location}/{name}")

    def _describe(self, listing: DataFrame, suffix: str) -> DataFrame:
        size = when(~col("_metadata.file_path").rlike(_PIECE_SUFFIX), col("length"))
        files = listing.select(
            self._file_path(), _file_url().alias("url"), size.alias("size_bytes")
        )
        return files.where(col("file_path").endswith(suffix))

    def _file_path(self) -> Column:
        relative_path = _percent_decode(
            substr(_file_url(), lit(len(self._root_url) + 2))
        )
        if self.escaped_names:
            relative_path = _percent_decode(replace(relative_path, lit(NAME_BREAK)))
        return relative_path.alias("file_path")


def iter_file_batches(listing: DataFrame) -> Iterator[list[LandedFile]]:
    """Yield a listing's distinct files in batches for reading. Only metadata is sent to the driver, incrementally."""
    return _batch_files(
        LandedFile(*row)
        for row in listing.dropDuplicates(["file_path"]).toLocalIterator()
    )


def _batch_files(files: Iterable[LandedFile]) -> Iterator[list[LandedFile]]:
    files = iter(files)
    while batch := list(islice(files, FILES_PER_BATCH)):
        yield batch


def _file_url() -> Column:
    return regexp_replace("_metadata.file_path", _PIECE_SUFFIX, "")


def _percent_decode(text: Column) -> Column:
    # Escape plus signs first, because url_decode follows HTML form encoding and would decode them as spaces.
    return url_decode(replace(text, lit("+"), lit("%2B")))
