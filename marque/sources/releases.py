"""Output folders that are replaced or added to while others read them.

Every write goes to a folder of its own under the output. When it is complete, a
record that names it is added, and only recorded folders are ever read. So
readers see the old output or the new one, never both or half, and what a broken
run left behind stays unread. The newest recorded replacement and all
additions since then are current. Earlier folders stay until their owner removes
them. One run at a time may write to an output.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_RECORD = "number bigint, folder string, replaces boolean, writer string, batch bigint"


@dataclass(frozen=True)
class Part:
    """A complete folder of an output, and the writer and batch it came from."""

    folder: str
    writer: str | None
    batch: int | None


def _records(spark: SparkSession, out: str) -> list:
    try:
        return sorted(spark.read.schema(_RECORD).parquet(posixpath.join(out, "_written")).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _record(spark: SparkSession, out: str, folder: str, replaces: bool, writer: str | None, batch: int | None) -> None:
    number = max((r.number for r in _records(spark, out)), default=0) + 1
    row = spark.createDataFrame([(number, folder, replaces, writer, batch)], _RECORD)
    row.coalesce(1).write.mode("append").parquet(posixpath.join(out, "_written"))


def current_parts(spark: SparkSession, out: str) -> list[Part]:
    """The folders that make up ``out`` now; none before the first write."""
    records = _records(spark, out)
    newest = max((r.number for r in records if r.replaces), default=0)
    place = lambda folder: folder if "/" in folder else posixpath.join(out, folder)
    return [Part(place(r.folder), r.writer, r.batch) for r in records if r.number >= newest]


def current_folder(spark: SparkSession, out: str) -> str:
    """The folder of an output that is only ever replaced."""
    parts = current_parts(spark, out)
    if len(parts) != 1:
        raise ValueError(f"{out} has {len(parts)} current folders")
    return parts[0].folder


def replace(spark: SparkSession, out: str, write: Callable[[str], object]) -> None:
    """Let ``write`` fill a new folder, which then takes the place of all earlier ones."""
    folder = f"part={uuid.uuid4().hex}"
    write(posixpath.join(out, folder))
    _record(spark, out, folder, True, None, None)


def add(spark: SparkSession, out: str, write: Callable[[str], object], writer: str | None = None, batch: int | None = None) -> None:
    """Let ``write`` fill a new folder that joins the current ones.

    With ``writer`` and ``batch`` a batch is added once: if it is recorded, nothing happens."""
    if writer is not None and any((r.writer, r.batch) == (writer, batch) for r in _records(spark, out)):
        return
    folder = f"part={uuid.uuid4().hex}"
    write(posixpath.join(out, folder))
    _record(spark, out, folder, False, writer, batch)


def adopt(spark: SparkSession, out: str, folders: list[str]) -> None:
    """Start an output with the data in existing ``folders`` (full paths), which stay where they are."""
    if not _records(spark, out):
        for folder in folders:
            _record(spark, out, folder, folder == folders[0], None, None)


def read_current(spark: SparkSession, out: str, table: str = "") -> DataFrame:
    """An output's current Parquet data, or that of one ``table`` written in it."""
    return spark.read.parquet(posixpath.join(current_folder(spark, out), table))
