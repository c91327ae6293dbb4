"""One exactly named file per key, assembled from ordered slices.

Spark's file writer names its output ``part-<n>-<uuid>`` inside
``key=value`` folders and adds marker and checksum files; the export needs
``<folder>/<name>`` and nothing else.  The sink therefore works in two
Spark jobs:

1. **Stage.**  The fragments are range-partitioned on their full sort order
   and sorted within each partition.  Range partitioning samples the data,
   so a hot key is cut into contiguous slices held by different tasks, and
   no task holds more than its share of rows.  Each task writes one text
   file ``seg=<partition>/part-…``: its fragments in order, each followed by
   the separator (the text writer's ``lineSep``).  The first fragment of a
   key is preceded by ``\\n<name>\\t``, so a slice file reads as an optional
   continuation of the previous slice's last key followed by whole keys.
   Partition numbers follow the range order.  Spark's commit protocol makes
   task retries and speculation safe.

2. **Publish.**  Slices are cut into byte ranges, about two per core.  One
   task per range streams it and writes every key whose first fragment
   starts in the range, to a temporary file that is then renamed to its
   final name, replacing a same-name file.  On object stores, where a
   rename is a copy and an upload becomes visible only when complete, the
   file is written straight to its final name.  When a key runs past the range
   or the slice, the task reads on until the key ends; the tasks of the
   following ranges skip those leading bytes.  Only keys that cross a range
   boundary are read twice, and only by one task each.

Row data never passes through the Spark driver, no step holds a key in
memory (copies use a fixed buffer), and repeating any task rewrites the
same bytes.  Names and texts must not contain a newline or tab.  A name may
be a relative path such as ``20250102/12_101.csv``, without empty, ``.`` or
``..`` parts, so that one run can fill several folders.  A violating row
fails the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.files import COPY_BUFFER, OBJECT_STORES, is_object_store, join, move_into_place, resolve
from keyed_export.session import RunFolder

PUBLISHED_SCHEMA = "file_name string, n_bytes bigint, n_slices int"

_KEY_START = b"\n"
_NAME_END = b"\t"


def stage_fragments(
    fragments: DataFrame,
    staging: str,
    *,
    name: Column,
    order: Sequence[str],
    text: Column,
    first: Column,
    sep: str,
) -> None:
    """Write the fragments, range-split and ordered, under ``staging`` (job 1).

    ``order`` must give a total order whose leading columns determine
    ``name``; ``first`` marks the first fragment of each name.  ``name``,
    ``text`` and ``first`` are evaluated after the shuffle, so only the
    narrow ``order`` columns cross it.
    """
    bad_name = name.rlike("[\t\n]") | name.rlike(r"(^|/)\.{0,2}(/|$)")
    bad_text = text.rlike("[\t\n]")
    checked_name = F.when(bad_name, F.raise_error(F.lit("file name holds a tab, a newline or an empty or dotted path part"))).otherwise(name)
    checked_text = F.when(bad_text, F.raise_error(F.lit("fragment text holds a tab or newline"))).otherwise(text)
    marked = F.when(first, F.concat(F.lit("\n"), checked_name, F.lit("\t"), checked_text)).otherwise(checked_text)
    ranged = fragments.repartitionByRange(*order)
    staged = ranged.select(F.spark_partition_id().alias("seg"), *order, marked.alias("value"))
    (
        staged.sortWithinPartitions("seg", *order)
        .select("seg", "value")
        .write.partitionBy("seg")
        .option("lineSep", sep)
        .option("compression", "none")
        .mode("errorifexists")
        .text(staging)
    )


class _Output:
    """A file being written, optionally holding back its last bytes.

    It is written to ``target`` when given, else to a new temporary name
    under ``scratch``.
    """

    def __init__(self, scratch: str, holdback: int, target: str | None = None) -> None:
        self.temp = target if target is not None else join(scratch, uuid.uuid4().hex)
        fs, path = resolve(self.temp)
        if fs.type_name not in OBJECT_STORES:
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.stream = fs.open_output_stream(path)
        self.holdback = holdback
        self.pending = b""
        self.written = 0

    def _emit(self, data) -> None:
        if len(data):
            self.stream.write(data)
            self.written += len(data)

    def write(self, data) -> None:
        """Append ``data`` (bytes or a memoryview), keeping the last ``holdback`` bytes pending."""
        n, k = len(data), self.holdback
        if n == 0:
            return
        if k == 0:
            self._emit(data)
        elif n >= k:
            self._emit(self.pending)
            self._emit(data[: n - k])
            self.pending = bytes(data[n - k :])
        else:
            combined = self.pending + bytes(data)
            self._emit(combined[: max(len(combined) - k, 0)])
            self.pending = combined[max(len(combined) - k, 0) :]

    @property
    def size(self) -> int:
        return self.written + len(self.pending)

    def close(self, tail: bytes | None = None) -> int:
        """Close; ``tail`` replaces the held-back bytes, ``None`` keeps them."""
        self._emit(self.pending if tail is None else tail)
        self.stream.close()
        return self.written


class _Slice:
    """Sequential reader of one staged slice file from a byte offset, in fixed-size buffers."""

    def __init__(self, uri: str, start: int = 0) -> None:
        fs, path = resolve(uri)
        self.uri = uri
        self.stream = fs.open_input_file(path)
        if start:
            self.stream.seek(start)
        self.origin = start
        self.buffer = b""
        self.at = 0

    @property
    def position(self) -> int:
        """Offset in the file of the next unread byte."""
        return self.origin + self.at

    def at_end(self) -> bool:
        """True when every byte is consumed; refills the buffer otherwise."""
        if self.at >= len(self.buffer):
            self.origin += len(self.buffer)
            self.buffer, self.at = self.stream.read(COPY_BUFFER), 0
        return self.at >= len(self.buffer)

    def until(self, marker: bytes) -> tuple[memoryview, bool]:
        """Consume the buffered bytes up to ``marker`` (and the marker); say whether it was found.

        Returns a view, not a copy, so scanning a buffer is linear in its
        size however many keys it holds.
        """
        view = memoryview(self.buffer)
        cut = self.buffer.find(marker, self.at)
        if cut < 0:
            piece, self.at = view[self.at :], len(self.buffer)
            return piece, False
        piece, self.at = view[self.at : cut], cut + len(marker)
        return piece, True

    def close(self) -> None:
        self.stream.close()


def _copy_until_key(source: _Slice, out: _Output | None) -> bool:
    """Copy bytes up to the next key start into ``out`` (or skip them); True if one was found."""
    while not source.at_end():
        piece, found = source.until(_KEY_START)
        if out is not None:
            out.write(piece)
        if found:
            return True
    return False


def _skip_to_key(source: _Slice, high: int) -> bool:
    """Skip to the next key start; True only if it lies before offset ``high``.

    Stops reading once the range is passed, so a range inside a long key
    reads at most one buffer.
    """
    while not source.at_end() and source.position < high:
        _, found = source.until(_KEY_START)
        if found:
            return source.position - 1 < high
    return False


def _read_name(source: _Slice) -> str:
    parts = []
    while not source.at_end():
        piece, found = source.until(_NAME_END)
        parts.append(bytes(piece))
        if found:
            return b"".join(parts).decode("utf-8")
    raise ValueError(f"slice {source.uri} ends inside a file name")


def _publisher(folder: str, scratch: str, slices, ranges, sep: str, end: str):
    sep_b, end_b = sep.encode("utf-8"), end.encode("utf-8")
    direct = is_object_store(folder)

    def start(file: str) -> _Output:
        return _Output(scratch, len(sep_b), join(folder, file) if direct else None)

    def finish(out: _Output, file: str, uri: str) -> int:
        if out.pending != sep_b:
            raise ValueError(f"slice {uri}: file {file} does not end with the separator")
        n = out.close(end_b)
        if not direct:
            move_into_place(out.temp, join(folder, file))
        return n

    def publish_range(index: int, low: int, high: int) -> list[tuple[str, int, int]]:
        uris = slices.value
        done = []
        source = _Slice(uris[index], low)
        try:
            found = _skip_to_key(source, high)
            while found and source.position - 1 < high:
                file = _read_name(source)
                out = start(file)
                found = _copy_until_key(source, out)
                n_slices, following = 1, index + 1
                while not found and following < len(uris):
                    nxt = _Slice(uris[following])
                    before = out.size
                    try:
                        ended = _copy_until_key(nxt, out)
                    finally:
                        nxt.close()
                    n_slices += out.size > before
                    following += 1
                    if ended:
                        break
                done.append((file, finish(out, file, uris[index]), n_slices))
        finally:
            source.close()
        return done

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = ranges.value
        for batch in batches:
            rows = [r for task in batch["id"] for r in publish_range(*plan[int(task)])]
            yield pd.DataFrame(rows, columns=["file_name", "n_bytes", "n_slices"])

    return run


def plan_ranges(sizes: list[int], tasks: int) -> list[tuple[int, int, int]]:
    """Cut slices into about ``tasks`` byte ranges ``(slice, low, high)``, in proportion to size.

    Every slice gets at least one range; ranges of a slice cover it without
    gaps.  A task owns the files whose first fragment starts in its range.
    """
    total = sum(sizes) or 1
    plan = []
    for index, size in enumerate(sizes):
        parts = max(1, min(size, -(-size * tasks // total)))
        bounds = [size * i // parts for i in range(parts + 1)]
        plan.extend((index, bounds[i], bounds[i + 1]) for i in range(parts))
    return plan


def list_slices(staging: str) -> list[tuple[str, int]]:
    """URIs and sizes of the staged slice files, in slice order."""
    fs, root = resolve(staging)
    found = []
    for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        rel = info.path[len(root) :].lstrip("/")
        folder, _, base = rel.rpartition("/")
        if info.type == pafs.FileType.File and folder.startswith("seg=") and not base.startswith((".", "_")):
            found.append((int(folder[len("seg=") :]), info.path, info.size))
    prefix = staging[: len(staging) - len(root)] if staging.endswith(root) else ""
    return [(prefix + path, size) for _, path, size in sorted(found)]


def publish_staged(spark: SparkSession, staging: str, folder: str, run: RunFolder, *, sep: str, end: str) -> DataFrame:
    """Assemble the staged slices into files under ``folder`` (job 2).

    Slices are cut into byte ranges in proportion to their size, about two
    per core.  One task per range writes every file whose first fragment
    starts in its range, reading on past the range, and into later slices,
    while the file continues.  Returns ``file_name, n_bytes, n_slices`` per
    file; the result is written to the run folder and read back, so no copy
    repeats however often the result is used.  Only slice paths and sizes
    (one per partition of the staging job) pass through the Spark driver.
    """
    listed = list_slices(staging)
    if not listed:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    plan = plan_ranges([size for _, size in listed], 2 * spark.sparkContext.defaultParallelism)
    uris = spark.sparkContext.broadcast([uri for uri, _ in listed])
    ranges = spark.sparkContext.broadcast(plan)
    tasks = spark.range(len(plan), numPartitions=len(plan))
    published = tasks.mapInPandas(_publisher(folder, run.path("assemble"), uris, ranges, sep, end), PUBLISHED_SCHEMA)
    result_path = run.path("published")
    published.write.mode("errorifexists").parquet(result_path)
    return spark.read.parquet(result_path)


def write_file_per_key(
    fragments: DataFrame,
    folder: str,
    run: RunFolder,
    *,
    name: Column,
    order: Sequence[str],
    text: Column,
    first: Column,
    sep: str = ",",
    end: str = "\n",
) -> DataFrame:
    """Write one file per distinct ``name`` under ``folder``.

    A file's content is the ``text`` of its fragments in ``order``, joined by
    ``sep``, followed by ``end``.  ``first`` is true on exactly the first
    fragment (in ``order``) of each name.  Files of other names in
    ``folder`` are left alone; a same-name file is replaced.  Staging lives
    in ``run`` and is removed afterwards, also when a job fails, so
    ``folder`` never holds part, marker, checksum or staging files.

    Returns ``file_name, n_bytes, n_slices`` per written file.  Input with no
    rows writes no file and returns no rows.
    """
    staging = run.path("staging")
    try:
        stage_fragments(fragments, staging, name=name, order=order, text=text, first=first, sep=sep)
        return publish_staged(fragments.sparkSession, staging, folder, run, sep=sep, end=end)
    finally:
        run.remove("staging")
        run.remove("assemble")


def write_lines_per_key(lines: DataFrame, folder: str, run: RunFolder, *, name: Column, line: Column) -> DataFrame:
    """Write each row's ``line`` plus a newline as its own file ``name``.

    ``name`` must be unique per row.  This is :func:`write_file_per_key` with
    one fragment per file.
    """
    keyed = lines.select(name.alias("_name"), line.alias("_line"))
    return write_file_per_key(
        keyed, folder, run, name=F.col("_name"), order=["_name"], text=F.col("_line"), first=F.lit(True)
    )
