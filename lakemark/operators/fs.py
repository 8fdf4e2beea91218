"""File system access through Spark's Hadoop configuration (local, HDFS, object stores).

Control logs (lake commits, warehouse loads, job steps) hold small JSON records.
A file is written to a hidden temporary name and then renamed into place, so
readers see either the whole file or nothing.  Data never goes through these
helpers; only control rows do.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark would write it to."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself; a missing one is no error."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _publish_text(spark: SparkSession, path: str, text: str) -> None:
    folder, name = path.rsplit("/", 1)
    fs, final = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish control record {final}")


def _published(spark: SparkSession, folder: str) -> list[str]:
    """Names of the published files in ``folder``, in order."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name for name in names if name.endswith(".json") and not name.startswith("."))


class ControlLog:
    """Published JSON records with a snapshot after every ``snapshot_every`` files.

    Layout::

        <folder>/snapshot-<k>.json            all records before part k
        <folder>/part-<k>/<order key>-*.json  the records since then

    A reader opens the newest snapshot and the few files after it, however
    long the log is.  One writer at a time is assumed; several objects may
    write in turn.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot_every: int = 50):
        self.spark, self.folder, self.snapshot_every = spark, folder, snapshot_every
        self._part: int | None = None

    def _snapshot(self, part: int) -> str:
        return f"{self.folder}/snapshot-{part:08d}.json"

    def _current_part(self) -> int:
        """The part that takes new records: that of the newest snapshot."""
        if self._part is None:
            snapshots = _published(self.spark, self.folder)
            self._part = int(snapshots[-1][len("snapshot-"):-len(".json")]) if snapshots else 0
        while path_exists(self.spark, self._snapshot(self._part + 1)):
            self._part += 1
        return self._part

    def read(self) -> list[dict]:
        """All published records in the order of their parts and names."""
        part = self._current_part()
        own = f"{self.folder}/part-{part:08d}"
        texts = [_read_text(self.spark, self._snapshot(part))] if part else []
        texts += [_read_text(self.spark, f"{own}/{name}") for name in _published(self.spark, own)]
        return [json.loads(line) for text in texts for line in text.split("\n") if line]

    def append(self, records: list[dict], order_key: str) -> None:
        """Publish records together: readers see all of them or none."""
        part = self._current_part()
        own = f"{self.folder}/part-{part:08d}"
        _publish_text(self.spark, f"{own}/{order_key}-{uuid.uuid4().hex}.json", _lines(records))
        if len(_published(self.spark, own)) >= self.snapshot_every:
            _publish_text(self.spark, self._snapshot(part + 1), _lines(self.read()))


def _lines(records: list[dict]) -> str:
    return "\n".join(json.dumps(record, default=str) for record in records)
