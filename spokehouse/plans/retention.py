"""Identify table versions that are no longer needed. Deletion is left to the storage system's own tools."""

from collections.abc import Iterator

from spokehouse.curated.changes import ChangeFeed
from spokehouse.feeds import FEEDS
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.tables import Warehouse
from spokehouse.sources.versions import VersionedFolder

# Warehouse directories that contain keyed tables. The others are append-only.
KEYED_AREAS = ("validated", "curated", "exports", "live", "state")


def find_superseded_folders(warehouse: Warehouse, keep_versions: int = 3) -> list[str]:
    """List folders referenced by neither a table's last ``keep_versions`` versions nor a change feed's baseline."""
    fs = FileSystem(warehouse.spark, warehouse.root)
    protected_folders = {
        folder
        for feed in FEEDS
        for folder in ChangeFeed(warehouse, feed).base_folders()
    }
    protected_folders |= {folder.rpartition("/")[0] for folder in protected_folders}
    tables = (
        table
        for area in KEYED_AREAS
        for table in _discover_tables(fs, f"{warehouse.root}/{area}")
    )
    return [
        folder
        for table in tables
        for folder in table.superseded(keep_versions)
        if folder not in protected_folders
    ]


def _discover_tables(fs: FileSystem, folder: str) -> Iterator[VersionedFolder]:
    names = fs.names(folder)
    if any(name.startswith("write=") for name in names):
        yield VersionedFolder(fs, folder)
    else:
        for name in names:
            yield from _discover_tables(fs, f"{folder}/{name}")
