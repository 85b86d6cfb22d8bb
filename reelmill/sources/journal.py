"""Small job state records persisted across runs on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Journal:
    """A single-writer, append-only log of numbered JSON files. The latest record holds the current state.

    Each record is written to a hidden temporary file and then renamed, so a crash never leaves a partial record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.length = self._find_length()

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        if not self.length:
            return None
        stream = self._files.open(self._record(self.length))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Commit the next record. Fails if another writer has appended since this journal was opened."""
        temp_path = self._path(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        target_path = self._record(self.length + 1)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer published {target_path.toString()} first"
            )
        self.length += 1

    def _record(self, sequence_number: int):
        return self._path(self._folder, f"{sequence_number:010d}.json")

    def _find_length(self) -> int:
        """Find the last sequence number by exponential search, which scales to long journals. Assumes no gaps."""
        length, step = 0, 1
        while step:
            if self._files.exists(self._record(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        return length
