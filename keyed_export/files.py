"""File-system access for the publish step, through ``pyarrow.fs``.

Spark writes and lists files itself; these helpers only copy, move and
delete whole files that Spark has already committed.  They run both on the
Spark driver and inside Python tasks on executors.
"""

from __future__ import annotations

import os
from functools import lru_cache
from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

#: Bytes copied per read while assembling a file.
COPY_BUFFER = 8 * 1024 * 1024

_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@lru_cache(maxsize=256)
def _remote_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """A folder's file system and plain path; the client is reused for every file in it."""
    return pafs.FileSystem.from_uri(uri)


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Return the file system and the plain path of a Spark-style path or URI."""
    parsed = urlparse(uri)
    if not parsed.scheme:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    scheme = _HADOOP_SCHEMES.get(parsed.scheme, parsed.scheme)
    if scheme == "file":
        return pafs.LocalFileSystem(), parsed.path
    folder, _, name = (scheme + uri[len(parsed.scheme) :]).rstrip("/").rpartition("/")
    if not parsed.path.strip("/"):
        return _remote_folder(f"{folder}/{name}")
    fs, path = _remote_folder(folder)
    return fs, join(path, name)


#: File system kinds whose uploads become visible only when complete, so a
#: file can be written straight to its final name.
OBJECT_STORES = frozenset({"s3", "gcs", "abfs"})


def is_object_store(uri: str) -> bool:
    """True when ``uri`` is on an object store, where a rename is a copy."""
    fs, _ = resolve(uri)
    return fs.type_name in OBJECT_STORES


def join(folder: str, name: str) -> str:
    """Join a folder URI and a relative name with one slash."""
    return folder.rstrip("/") + "/" + name.lstrip("/")


def remove_tree(uri: str) -> None:
    """Delete a folder and everything in it; a missing folder is fine."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        fs.delete_dir(path)


def qualify(spark: SparkSession, path: str) -> str:
    """The full URI of a path, as Spark itself would resolve it.

    A path without a scheme belongs to the session's default file system,
    and a mounted one to the file system behind the mount.  Tasks must get
    the full URI, because they cannot see these settings.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    named = hadoop.Path(path)
    fs = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = fs.makeQualified(named)
    if fs.getScheme() != "viewfs":
        return full.toString()
    known, rest = full, ""
    while not fs.exists(known):
        rest = "/" + known.getName() + rest
        known = known.getParent()
    return fs.resolvePath(known).toString().rstrip("/") + rest


def move_into_place(source: str, target: str) -> None:
    """Move a finished file to its final name, replacing a file already there.

    Within one file system this is a rename, atomic on POSIX and HDFS.
    Across file systems the bytes are copied and the source removed.
    """
    src_fs, src = resolve(source)
    dst_fs, dst = resolve(target)
    dst_fs.create_dir(os.path.dirname(dst), recursive=True)
    if type(src_fs) is type(dst_fs):
        try:
            src_fs.move(src, dst)
            return
        except OSError:
            pass
    pafs.copy_files(src, dst, source_filesystem=src_fs, destination_filesystem=dst_fs)
    src_fs.delete_file(src)
