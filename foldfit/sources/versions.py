"""A versioned Parquet table with atomic commits."""

import math
from collections.abc import Callable, Container, Iterator

from pyspark.sql import DataFrame, SparkSession

from foldfit.sources import folders
from foldfit.sources.tables import create_small_dataframe

# Number of recent versions to retain so that in-flight readers can finish.
RECENT_VERSIONS = 10

_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A single-writer table that stores each numbered version in its own folder.

    A version is committed by writing an empty marker file after its data. Nothing is renamed or
    overwritten, so a failure at any point leaves earlier versions readable, even on object
    stores. Folders without a commit marker are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._removers: dict[int, Callable[[], object]] = {}

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version for version, _ in self._newest_first()), -1)

    def read(self, version: float = math.inf) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Empty before the first commit."""
        for _, path in self._newest_first(up_to=version):
            return self._read([path])
        return self._read([])

    def read_all(self, after: int = -1) -> DataFrame:
        """Read all versions newer than ``after``, for tables whose versions hold only new rows."""
        return self._read([path for _, path in self._newest_first(after)])

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as ``version`` (default: the next one) and return the version number.

        The write is skipped if the table is already at or past that version.
        """
        latest_version = self.last_version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            path, cleanup = folders.make_unique_folder(
                self._spark, self._folder, f"{version:010d}"
            )
            df.write.mode("append").parquet(path)
            folders.write_text(self._spark, f"{path}/{_COMMIT_MARKER}", "")
            self._removers[version] = cleanup
        return version

    def prune(self, keep: Container[int] = (), recent: int = RECENT_VERSIONS) -> None:
        """Delete versions this instance wrote, except the last ``recent`` and those in ``keep``."""
        for version in list(self._removers)[:-recent]:
            if version not in keep:
                self._removers.pop(version)()

    def _newest_first(
        self, after: int = -1, up_to: float = math.inf
    ) -> Iterator[tuple[int, str]]:
        for name in reversed(folders.list_child_names(self._spark, self._folder)):
            version_prefix = name.partition("-")[0]
            path = f"{self._folder}/{name}"
            is_in_range = (
                version_prefix.isdigit() and after < int(version_prefix) <= up_to
            )
            if is_in_range and folders.exists(self._spark, f"{path}/{_COMMIT_MARKER}"):
                yield int(version_prefix), path

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
