"""A folder of plot text files as a Spark data source.

Layout: ``<base>/<root>/<category>/<year>/<slug>.txt``.  Rows have the shape of a
plot-file table: ``path`` relative to ``base`` (so the root folder is the first segment),
``content`` as UTF-8 text, ``n_bytes`` and ``modified_at``.

Spark's built-in text and binary-file readers skip names starting with '_' or '.', and
slugs can start with '_', so this source lists and reads files itself.  The driver lists
the files and deals them into partitions of bounded size, whatever folders they are in, so
reading is spread over the cluster.
Writing creates one file per row; a retried task rewrites the same bytes to the same
names, so retries are harmless.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from reelnet.sources.files import filesystem, join, qualified

#: Bytes that one task reads, unless a single file has more; each file counts as FILE_COST more.
PARTITION_BYTES, FILE_COST = 64 << 20, 64 << 10

FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("content", StringType(), True),
    StructField("n_bytes", LongType(), True),
    StructField("modified_at", TimestampNTZType(), True),
])


class _Files(InputPartition):
    """Paths and times of change of the files that one task reads."""

    def __init__(self, files: list[tuple[str, dt.datetime | None]]):
        super().__init__(None)
        self.files = files


def _file_row(fs, base: str, rel: str, mtime: dt.datetime | None):
    with fs.open_input_stream(join(base, rel)) as f:
        data = f.read()
    if mtime is not None and mtime.tzinfo:
        mtime = mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (rel, data.decode("utf-8", errors="replace"), len(data), mtime)


class _Reader(DataSourceReader):
    def __init__(self, base: str):
        self.base = base

    def partitions(self):
        fs, base = filesystem(self.base)
        prefix = base.rstrip("/") + "/"
        parts, size = [_Files([])], 0
        for info in sorted(fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)), key=lambda i: i.path):
            if info.type != pafs.FileType.File:
                continue
            cost = (info.size or 0) + FILE_COST
            if parts[-1].files and size + cost > PARTITION_BYTES:
                parts.append(_Files([]))
                size = 0
            parts[-1].files.append((info.path.removeprefix(prefix), info.mtime))
            size += cost
        return parts

    def read(self, partition: _Files):
        fs, base = filesystem(self.base)
        for rel, mtime in partition.files:
            yield _file_row(fs, base, rel, mtime)


class _Commit(WriterCommitMessage):
    def __init__(self, n: int):
        self.n = n


def fit_name(rel: str, max_name_bytes: int) -> str:
    """``rel`` with its last segment shortened to ``max_name_bytes`` if it is longer: a
    prefix, '_' and 8 hex digits of the full name's SHA-1, so shortened names stay
    distinct and remain valid slugs."""
    head, _, name = rel.rpartition("/")
    raw = name.encode("utf-8")
    if len(raw) <= max_name_bytes:
        return rel
    stem, dot, ext = name.rpartition(".")
    suffix = "_" + hashlib.sha1(raw).hexdigest()[:8] + (dot + ext if dot else "")
    keep = stem.encode("utf-8")[: max_name_bytes - len(suffix.encode("utf-8"))]
    short = keep.decode("utf-8", errors="ignore") + suffix
    return f"{head}/{short}" if head else short


class _Writer(DataSourceWriter):
    def __init__(self, base: str, max_name_bytes: int):
        self.base = base
        self.max_name_bytes = max_name_bytes

    def write(self, rows):
        fs, base = filesystem(self.base)
        n = 0
        made: set[str] = set()
        for row in rows:
            full, short = join(base, row["path"]), join(base, fit_name(row["path"], self.max_name_bytes))
            parent = full.rsplit("/", 1)[0]
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            data = (row["content"] or "").encode("utf-8")
            try:
                _write(fs, full, data)
            except OSError:
                if short == full:
                    raise
                _write(fs, short, data)
            n += 1
        return _Commit(n)


def _write(fs, path: str, data: bytes) -> None:
    with fs.open_output_stream(path) as out:
        out.write(data)


class PlotFolderSource(DataSource):
    """``spark.read.format("plotfolder").load(base)`` and ``df.write.format("plotfolder")``.

    Option: ``max_name_bytes`` (default 255, the usual file-system limit) for writing: longer file
    names are shortened by ``fit_name`` if the store refuses them.
    """

    @classmethod
    def name(cls):
        return "plotfolder"

    def schema(self):
        return FILE_SCHEMA

    def reader(self, schema):
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"], int(self.options.get("max_name_bytes", 255)))


def register(spark: SparkSession) -> None:
    """Make the ``plotfolder`` format available to this session."""
    spark.dataSource.register(PlotFolderSource)


def read_plot_folder(spark: SparkSession, base: str):
    """Plot files under ``base`` as (path, content, n_bytes, modified_at) rows."""
    register(spark)
    return spark.read.format("plotfolder").load(qualified(spark, base))


def write_plot_folder(files, base: str, max_name_bytes: int = 255) -> None:
    """Write (path, content) rows as one UTF-8 file each under ``base``."""
    register(files.sparkSession)
    (files.select("path", "content").write.format("plotfolder")
     .option("max_name_bytes", str(max_name_bytes)).mode("append").save(qualified(files.sparkSession, base)))
