"""Listings of all files below a folder, hidden ones included, as a Spark data source.

Spark's own file sources skip names that start with an underscore or a dot. This one asks
the file system itself: each subfolder is listed by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


@dataclass
class Folder(InputPartition):
    """What one task lists: a folder's own files, or with deep also all below it."""

    path: str
    deep: bool


def open_folder(address: str) -> tuple[FileSystem, str, str]:
    """The file system, the folder's path in it, and what full paths have before that."""
    address = address.rstrip("/") or "/"
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    system, path = FileSystem.from_uri(address)
    return system, path, "file:" if address.startswith("/") else address.removesuffix(path)


class ListingReader(DataSourceReader):
    def __init__(self, address: str):
        self.address = address

    def partitions(self) -> list[Folder]:
        system, path, _ = open_folder(self.address)
        below = system.get_file_info(FileSelector(path))
        return [Folder(path, False), *[Folder(f.path, True) for f in below if f.type == FileType.Directory]]

    def read(self, partition: Folder) -> Iterator[tuple[str, int, datetime]]:
        system, _, before = open_folder(self.address)
        for found in system.get_file_info(FileSelector(partition.path, recursive=partition.deep)):
            if found.type == FileType.File:
                yield before + found.path, found.size, found.mtime


class FileListing(DataSource):
    """One row per regular file: path, size_bytes and modified_at. No file is opened."""

    @classmethod
    def name(cls) -> str:
        return "file_listing"

    def schema(self) -> str:
        return "path string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema: object) -> ListingReader:
        return ListingReader(self.options["path"])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular file below folder, at any depth: path, size and modification time."""
    spark.dataSource.register(FileListing)
    return spark.read.format(FileListing.name()).load(folder)
