"""First lines and hashes of files, read by the tasks themselves.

Spark's ``binaryFile`` source reads a file whole or not at all, into one value
of at most 2 GB. Here a task opens the file with Arrow's file systems: it
fetches the first line without the rest, and hashes a file piece by piece, so
neither depends on the file's size. Where Arrow doesn't know the storage, the
file's content is taken from Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import ArrowInvalid, fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Column with a file's full address, as Spark lists it.
ADDRESS = "address"
#: Bytes fetched at a time for a first line, and the most that are looked through for its end.
HEAD_BYTES, LONGEST_LINE = 1 << 14, 1 << 20
HASH_BYTES = 1 << 23
#: Names that Hadoop and Arrow give to the same storage.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a Hadoop address."""
    scheme, rest = address.split(":", 1)
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest)}")


def can_open(folder: str) -> bool:
    """Whether Arrow knows the storage of ``folder`` and has what it needs to reach it."""
    try:
        locate(folder)
    except (ArrowInvalid, OSError):
        return False
    return True


def first_line(address: str) -> str:
    """The first line without its end, or its first ``LONGEST_LINE`` bytes."""
    system, path = locate(address)
    head = b""
    with system.open_input_file(path) as file:
        while b"\n" not in head and len(head) < LONGEST_LINE:
            piece = file.read(HEAD_BYTES)
            if not piece:
                break
            head += piece
    return head.split(b"\n", 1)[0].decode("utf-8", errors="replace")


def sha256(address: str) -> str:
    system, path = locate(address)
    digest = hashlib.sha256()
    with system.open_input_file(path) as file:
        while piece := file.read(HASH_BYTES):
            digest.update(piece)
    return digest.hexdigest()


def add_read(files: DataFrame, name: str, read: Callable[[str], str]) -> DataFrame:
    """Add what ``read`` finds at each file's address, in the tasks that hold the rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{name: [read(a) for a in batch[ADDRESS]]})

    return files.mapInPandas(run, T.StructType([*files.schema.fields, T.StructField(name, T.StringType())]))
