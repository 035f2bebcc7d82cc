"""Version history of a keyed table, recorded entirely in its folder names."""

from typing import NamedTuple, Self

from spokehouse.sources.filesystem import FileSystem


class WriteId(NamedTuple):
    """An idempotency key made of a writer name and an increasing sequence number. Repeated writes are skipped."""

    writer: str
    number: int


class Version(NamedTuple):
    """A committed write of all or some partitions, stored in a folder such as ``write=0000000012.some.changes.7``."""

    number: int
    is_whole: bool
    write_id: WriteId | None

    @property
    def name(self) -> str:
        scope = "all" if self.is_whole else "some"
        return ".".join(
            map(str, (f"write={self.number:010d}", scope, *(self.write_id or ())))
        )

    @classmethod
    def from_name(cls, name: str) -> Self:
        number, scope, *write_id = name.removeprefix("write=").split(".")
        if scope not in ("all", "some"):
            raise ValueError(f"{name} is not a write of a keyed table")
        return cls(
            int(number),
            scope == "all",
            WriteId(write_id[0], int(write_id[1])) if write_id else None,
        )


class VersionedFolder:
    """A folder with one subfolder per committed write, each containing one subfolder per partition written."""

    def __init__(self, files: FileSystem, path: str):
        self.path = path
        self._files = files

    def versions(self) -> list[Version]:
        return [Version.from_name(name) for name in self._files.names(self.path)]

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        return max((version.number for version in self.versions()), default=0)

    def version_of(self, write_id: WriteId) -> int | None:
        return next(
            (
                version.number
                for version in self.versions()
                if version.write_id == write_id
            ),
            None,
        )

    def progress(self, writer: str) -> int:
        """Return the writer's last committed sequence number, or -1 if it has not written."""
        write_ids = (
            version.write_id for version in self.versions() if version.write_id
        )
        return max(
            (write_id.number for write_id in write_ids if write_id.writer == writer),
            default=-1,
        )

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether this write, or a later one by the same writer, has been committed."""
        return (
            write_id is not None and self.progress(write_id.writer) >= write_id.number
        )

    def changed_since_last_write_of(self, writer: str) -> bool:
        """Return whether the latest version was committed by a different writer."""
        versions = self.versions()
        return bool(versions) and versions[-1].write_id != WriteId(
            writer, self.progress(writer)
        )

    def partitions(self, as_of: int | None = None) -> dict[str, str]:
        """Map each partition to its most recent folder at version ``as_of``, by default the latest."""
        versions = [
            version
            for version in self.versions()
            if as_of is None or version.number <= as_of
        ]
        if as_of and as_of not in (version.number for version in versions):
            raise FileNotFoundError(f"{self.path} has no version {as_of}")
        base_version = max(
            (version.number for version in versions if version.is_whole), default=0
        )
        active_writes = {
            version.name for version in versions if version.number >= base_version
        }
        folders = (
            folder.split("/") for folder in self._files.glob(self.path, "write=*/*=*")
        )
        return {
            name: f"{self.path}/{write}/{name}"
            for write, name in folders
            if write in active_writes
        }

    def superseded(self, keep_versions: int = 3) -> list[str]:
        """Return the folders that are not referenced by the last ``keep_versions`` versions.

        The folders of the last full write and of each writer's last write are retained even if empty, because
        their names hold commit metadata.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        versions = self.versions()
        live = {
            folder
            for version in versions[-keep_versions:]
            for folder in self.partitions(version.number).values()
        }
        markers = {
            (version.is_whole, version.write_id and version.write_id.writer): version
            for version in versions
        }
        retained = {
            f"{self.path}/{version.name}"
            for version in (*markers.values(), *versions[-keep_versions:])
        }
        retained |= {folder.rpartition("/")[0] for folder in live}
        write_paths = {f"{self.path}/{version.name}" for version in versions}
        partition_paths = {
            f"{path}/{name}" for path in retained for name in self._files.names(path)
        }
        return sorted((write_paths - retained) | (partition_paths - live))
