"""Version log for publishing new versions of a stored result without modifying earlier ones."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from winback.sources import files


@dataclass(frozen=True)
class Version:
    """A published version: its number, starting at 1, and its manifest."""

    number: int
    content: dict


@dataclass(frozen=True)
class Versions:
    """An append-only log of numbered JSON manifests under ``<folder>/versions``.

    A writer first writes its data to a new path and then publishes a manifest that references it.
    Until then readers keep seeing the previous version, so a writer can safely fail at any point.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> Version | None:
        """Return the latest version, or None if nothing has been published.

        Version numbers are contiguous, so an exponential search needs only a few existence checks
        even after years of micro-batches.
        """
        number, step = 0, 1
        while step:
            if files.exists(self.spark, self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return (
            Version(number, files.read_json(self.spark, self._path(number)))
            if number
            else None
        )

    def publish(self, content: dict, after: Version | None) -> None:
        """Publish the version following ``after``. Fails if another writer published it first."""
        files.create_json(
            self.spark, self._path(after.number + 1 if after else 1), content
        )

    def _path(self, number: int) -> str:
        return files.join(self.folder, "versions", f"{number:08d}.json")
