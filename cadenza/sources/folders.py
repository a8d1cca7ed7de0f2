"""Storage folders as tables: a data source that lists every file of a folder and writes rows as files.

Spark's own file sources skip names that begin with a dot or an underscore
and read some characters of a path as patterns.  This one lists through
``pyarrow.fs`` (local folders, HDFS and object stores), so names come back
exactly as stored and empty files count.  A listing reads no file; contents
are read for the listed rows that are still wanted.
"""

from __future__ import annotations

import fnmatch
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import BinaryType, StructField, StructType

from cadenza.functions.text import extension
from cadenza.operators.basic import union_sources


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, a path or a URI, and its path there."""
    local = re.sub(r"^file:(//)?(?=/)", "", folder)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", local):
        store, path = fs.FileSystem.from_uri(folder)
        return store, path.rstrip("/")
    return fs.LocalFileSystem(), local.rstrip("/")


def entries(store: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """What lies directly in a folder; nothing if it has gone."""
    return store.get_file_info(fs.FileSelector(path or "/", allow_not_found=True))


@dataclass
class Part(InputPartition):
    """Files below ``folder`` (relative to the root), or only those directly in it."""

    folder: str
    below: bool


class FolderReader(DataSourceReader):
    """Lists one subfolder per task, folder by folder."""

    def __init__(self, root: str, below: bool):
        self.root, self.below = root, below

    def partitions(self) -> list[Part]:
        if not self.below:
            return [Part("", False)]
        store, path = locate(self.root)
        folders = [info.base_name for info in entries(store, path) if info.type == fs.FileType.Directory]
        return [Part("", False), *(Part(folder, True) for folder in folders)]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        store, path = locate(self.root)
        open_ = [partition.folder]
        while open_:
            folder = open_.pop()
            found = entries(store, f"{path}/{folder}" if folder else path)
            if partition.below:
                open_ += [f"{folder}/{info.base_name}" for info in found if info.type == fs.FileType.Directory]
            files = [info for info in found if info.type == fs.FileType.File]
            times = [info.mtime_ns // 1000 if info.mtime_ns else None for info in files]
            table = pa.table({
                "folder": pa.array([folder] * len(files), pa.string()), "filename": pa.array([info.base_name for info in files], pa.string()),
                "length": pa.array([info.size for info in files], pa.int64()), "modified_at": pa.array(times, pa.timestamp("us"))})
            yield from table.to_batches(max_chunksize=10_000)


@dataclass
class Written(WriterCommitMessage):
    files: int


class FolderWriter(DataSourceWriter):
    """Writes each row's content to its path below the root.

    A file appears under its name only once it is whole, so a task that is
    run again leaves the same files, and a stopped job leaves no part of one.
    """

    def __init__(self, root: str, replace: bool):
        self.root, self.replace = root, replace

    def write(self, rows: Iterator[Row]) -> Written:
        store, path = locate(self.root)
        count, made = 0, set()
        for row in rows:
            target = f"{path}/{row.path}"
            if not self.replace and store.get_file_info(target).type != fs.FileType.NotFound:
                continue
            folder = target.rpartition("/")[0]
            if folder not in made:
                store.create_dir(folder, recursive=True)
                made.add(folder)
            waiting = f"{folder}/.{uuid.uuid4().hex}.writing"
            with store.open_output_stream(waiting) as out:
                out.write(row.content.encode() if isinstance(row.content, str) else bytes(row.content or b""))
            store.move(waiting, target)
            count += 1
        return Written(count)


class FolderSource(DataSource):
    """The data source ``folder``; options ``path``, ``below`` (list subfolders too) and ``replace`` (overwrite files)."""

    @classmethod
    def name(cls) -> str:
        return "folder"

    def schema(self) -> str:
        return "folder STRING, filename STRING, length BIGINT, modified_at TIMESTAMP_NTZ"

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options["path"], self.options.get("below") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> FolderWriter:
        return FolderWriter(self.options["path"], self.options.get("replace") == "true")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``, subfolders included: (folder, filename, length, modified_at).

    ``folder`` is the path from ``root``, empty for files directly in it.
    A folder that doesn't exist holds no files.
    """
    spark.dataSource.register(FolderSource)
    return spark.read.format("folder").option("below", True).load(root)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``, named by the last part of its path: (folder, filename, length, modified_at)."""
    spark.dataSource.register(FolderSource)
    files = spark.read.format("folder").load(folder)
    return files.withColumn("folder", F.lit(folder.rstrip("/").rsplit("/", 1)[-1]))


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add the bytes of each listed file (folder, filename, ... as of ``list_tree``) as ``content``.

    Files are dealt over all tasks first, since a listing may come from one;
    each is read on its own.  One that has gone since gets null.
    """
    session = files.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = locate(root)
        for batch in batches:
            for i, (folder, name) in enumerate(zip(batch.column("folder").to_pylist(), batch.column("filename").to_pylist())):
                try:
                    content = store.open_input_stream("/".join(part for part in (path, folder, name) if part)).read()
                except FileNotFoundError:
                    content = None
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([content], pa.binary())], names=[*batch.schema.names, "content"])

    dealt = files.repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "folder", "filename")
    return dealt.mapInArrow(read, StructType([*files.schema.fields, StructField("content", BinaryType())]))


def write_files(rows: DataFrame, root: str, replace: bool = False) -> None:
    """Write ``content`` (text or bytes) of each row to its ``path`` below ``root``; files that exist stay unless ``replace``."""
    rows.sparkSession.dataSource.register(FolderSource)
    rows.select("path", "content").write.format("folder").option("replace", replace).mode("append").save(root)


def scan_media(spark: SparkSession, folders: Sequence[str], glob: str | None = None,
               extensions: Iterable[str] | None = None, content: bool = True) -> DataFrame:
    """Files of several folders as a media table: (path, modified_at, length[, content]).

    ``glob`` filters file names (e.g. ``'temp_*'``); ``extensions`` keeps
    case-sensitive extensions such as ``('.mp3', '.wav')``.  ``path`` is
    ``<folder name>/<file name>``.
    """

    def scan(folder: str) -> DataFrame:
        files = list_files(spark, folder)
        if glob:
            files = files.filter(F.col("filename").rlike(f"^{fnmatch.translate(glob)}"))
        if extensions is not None:
            files = files.filter(extension("filename").isin(list(extensions)))
        if content:
            files = with_content(files, folder.rstrip("/").rpartition("/")[0] or "/")
        path = F.concat_ws("/", "folder", "filename").alias("path")
        return files.select(path, "modified_at", "length", *(["content"] if content else []))

    return union_sources(*map(scan, folders))
