"""Read a streaming query's progress from its checkpoint."""

import json

from pyspark.sql import SparkSession

from shelfledger.sources.folders import Folder


class CheckpointProgress:
    """A query's progress as of the last batch committed when this object was created.

    Sources are indexed from 0 in the order they appear in the query.
    """

    def __init__(self, spark: SparkSession, checkpoint_path: str) -> None:
        self._folder = Folder(spark, checkpoint_path)
        self._batch_id = max(
            (int(name) for name in self._folder.names("commits") if name.isdigit()),
            default=-1,
        )

    def is_current(self) -> bool:
        """Return whether a committed batch was found and no later batch has started."""
        return self._batch_id >= 0 and not self._folder.has(
            f"offsets/{self._batch_id + 1}"
        )

    def offset(self, source_index: int) -> str | None:
        """Return a source's committed offset as JSON, or None if nothing has been read from it."""
        if self._batch_id < 0:
            return None
        _version, _metadata, *offsets = self._folder.read_text(
            f"offsets/{self._batch_id}"
        ).splitlines()
        return None if offsets[source_index] == "-" else offsets[source_index]

    def files_read(self, source_index: int) -> set[str]:
        """Return the URIs of the files the query has processed from a file source."""
        offset, files = self.offset(source_index), set()
        for log_offset in reversed(
            range(json.loads(offset)["logOffset"] + 1 if offset else 0)
        ):
            log_path = f"sources/{source_index}/{log_offset}"
            # A compacted source log file also contains the entries of all earlier log files.
            is_compact = self._folder.has(f"{log_path}.compact")
            _version, *entries = self._folder.read_text(
                f"{log_path}.compact" if is_compact else log_path
            ).splitlines()
            files.update(json.loads(entry)["path"] for entry in entries)
            if is_compact:
                break
        return files
