"""Publish results atomically by writing to a new folder and then adding a commit record."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from casetally.sources.folders import Folder, StagingFolder


class JsonLog:
    """An append-only log of numbered JSON files. Each is written atomically and is immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        file_names = self._folder.names("*.json")
        self.records = list(map(self._folder.read_json, file_names))
        self._last_number = (
            int(file_names[-1].removesuffix(".json")) if file_names else 0
        )

    @property
    def latest(self) -> dict | None:
        """The most recent record, or None if the log is empty."""
        return self.records[-1] if self.records else None

    def add(self, record: dict) -> None:
        """Append a record, serializing decimals and dates as strings.

        Raises `FileExistsError` if another run has appended a record since the log was read.
        """
        record = json.loads(json.dumps(record, default=str))
        self._folder.write_json(f"{self._last_number + 1:012d}.json", record)
        self._last_number += 1
        self.records.append(record)


class VersionedStore(JsonLog):
    """A store with one folder per version, each committed by a record in `_editions`.

    Readers resolve versions through the commit records, so they never see output from running or
    failed jobs and are unaffected by new commits. Old versions are retained until the store's owner
    expires them.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, f"{store}/_editions")
        self._spark, self._store = spark, store

    def path_of(self, record: dict) -> str:
        """Return the path of the version that a commit record refers to."""
        return f"{self._store}/{record['folder']}"

    @contextmanager
    def draft(self) -> Iterator[StagingFolder]:
        """Yield a new staging folder, which is deleted on exit unless it was published."""
        staging = StagingFolder(
            self._spark, Folder(self._spark, self._store), "edition"
        )
        try:
            yield staging
        finally:
            # Reread the log from storage, since a call may have written its record and then failed.
            latest_records = map(
                self._folder.read_json, self._folder.names("*.json")[-1:]
            )
            if all(record["folder"] != staging.name for record in latest_records):
                staging.discard()

    def publish(self, staging: StagingFolder, **metadata) -> None:
        """Commit a staging folder as the latest version."""
        self.add({"folder": staging.name, **metadata})
