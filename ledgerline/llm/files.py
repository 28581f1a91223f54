"""Binary files that tasks write to the shared work folder.

A task writes under a name of its own attempt and reports the name in its
output rows. Once the job's rows are stored, only files named there count, so
a retried or speculative task leaves no wrong or double data.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder for files that tasks write."""
    folder = new_work_dir(spark, name)
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return folder


def new_file(folder: str, ending: str) -> tuple[str, fs.FileSystem, str]:
    """The address, file system and path of a file that no other task attempt has."""
    address = f"{folder}/{uuid.uuid4().hex}{ending}"
    return address, *fs.FileSystem.from_uri(address)
