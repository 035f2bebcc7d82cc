"""Restore a landing folder from its line archive, so that past deliveries can be reloaded."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace, sha1, url_encode

from spokehouse.sources.filesystem import FileSystem, TemporaryFolder
from spokehouse.sources.landing import NAME_BREAK, PIECE_NAME, LandingFolder
from spokehouse.sources.scratch import scratch_path, scratch_scope


def restore_landing_folder(
    lines: DataFrame, root: str, lines_per_piece: int = 100_000
) -> LandingFolder:
    """Write the archived files under ``root``, alongside any existing files.

    The executors write the text. A file longer than ``lines_per_piece`` is written by several tasks and
    restored as a folder of pieces. Each file is then published atomically by a rename.
    """
    spark = lines.sparkSession
    fs = FileSystem(spark, root)
    piece_index = expr(f"(line_no - 1) div {lines_per_piece}")
    tagged = lines.withColumns({"file_id": sha1("file_path"), "piece": piece_index})
    encoded_paths = (
        tagged.select("file_id", "file_path")
        .distinct()
        .select("file_id", _encode_path("file_path"))
    )

    with TemporaryFolder(spark, root) as staging:
        ordered = tagged.repartition("file_id", "piece").sortWithinPartitions(
            "file_id", "piece", "line_no"
        )
        ordered.select("file_id", "piece", "line_text").write.partitionBy(
            "file_id", "piece"
        ).text(f"{staging}/text")
        for file_id, encoded_path in encoded_paths.toLocalIterator():
            fs.rename(_assemble_pieces(fs, staging, file_id), f"{root}/{encoded_path}")
    return LandingFolder(spark, root, escaped_names=True)


@contextmanager
def temporarily_restored(lines: DataFrame) -> Iterator[LandingFolder]:
    """Restore the archived files to a landing folder in scratch space, and delete it when the block exits."""
    with scratch_scope(lines.sparkSession):
        yield restore_landing_folder(lines, scratch_path(lines.sparkSession, "landing"))


def _assemble_pieces(fs: FileSystem, staging: str, file_id: str) -> str:
    """Return the path of a file's only piece, or move its pieces in order to a new folder and return that path."""
    base_path = f"{staging}/text/file_id={file_id}"
    folders = sorted(
        fs.names(base_path), key=lambda folder: int(folder.removeprefix("piece="))
    )
    pieces = [
        f"{base_path}/{folder}/{name}"
        for folder in folders
        for name in fs.names(f"{base_path}/{folder}")
    ]
    if len(pieces) == 1:
        return pieces[0]
    for index, piece in enumerate(pieces):
        fs.rename(piece, f"{staging}/{file_id}/{PIECE_NAME.format(index)}")
    return f"{staging}/{file_id}"


def _encode_path(column: str) -> Column:
    """Percent-encode characters that could allow path traversal or cause a file to be hidden or misread.

    This includes all non-ASCII characters, which a JVM can misread under some locales. Names that become too long
    are split across subfolders.
    """
    replacements = {
        r"\+": " ",
        r"\*": "%2A",
        r"(?<!^|%2F)%2F(?!$)": "/",
        r"(?<=^|/)\.": "%2E",
        r"(?<=^|/)_|_$": "%5F",
        r"(?i)\.(?=(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$)": "%2E",
        r"([^/]{200})(?=[^/])": f"$1{NAME_BREAK}",
    }
    encoded = url_encode(column)
    for pattern, replacement in replacements.items():
        encoded = regexp_replace(encoded, pattern, replacement)
    return encoded
