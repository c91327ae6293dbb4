"""Exact Jaccard join of documents on word n-grams, in regions around pivots.

The Jaccard distance is a metric, so a pivot tells where near documents can
be: if two documents are within ``r``, their distances to it differ by ``r``
at most.  Most documents are as far as can be from any other document,
though, and would all crowd around every pivot.  The first pivots are
therefore single shingles, the longest (rarest) ones of each document: two
near documents always share one.  The documents around such a shingle form
a region together with the smallest of them.  Regions that are too large for
one task are divided further around pivot documents, with windows that
replicate documents near a border, until each fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.components import connected_components
from keyed_export.llm.shingles import batch_slices, combine, mix, slices, words_of
from keyed_export.llm.workers import prepare_workers
from keyed_export.session import RunFolder

SHINGLE_WORDS = 4
MIN_PERCENT = 85
#: Documents that one task compares with each other.
LEAF = 1_000
#: Pivot documents of a region that is divided, on average, and how often one may be divided.
PIVOTS, MAX_DEPTH = 4, 4
#: Near documents share this many shingles at the start of their order, or one in SHARE of all if that is more.
#: A document with fewer has no near one.  Higher values look at more shingles and at fewer whole documents.
SHARED, SHARE = 6, 32
#: One document in SAMPLE tells which shingles are common, at most MAX_COMMON of them.
#: They are looked at last; this changes the order of work and never the result.
SAMPLE, MAX_COMMON = 32, 1 << 20

_COMMON = np.uint64(1 << 62)


def shingle_sets(texts: pa.Array, size: int, common: np.ndarray | None = None) -> list[np.ndarray]:
    """The sorted shingle ids of every text: distinct runs of ``size`` words, or all its words if fewer.

    Longer shingles have smaller ids, and ``common`` ones the largest.
    """
    return [ids for part in slices(texts) for ids in _slice_sets(part, size, common)]


def _slice_sets(texts: pa.Array, size: int, common: np.ndarray | None) -> list[np.ndarray]:
    words = words_of(texts)
    ids, lengths, owners = combine(words, size)
    counts = np.bincount(words.texts, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        bounds = np.searchsorted(words.texts, np.r_[short, len(texts)])
        extra = []
        for text, at in zip(short.tolist(), bounds.tolist(), strict=False):
            value = np.array([counts[text]], np.uint64)
            for word in words.hashes[at : at + counts[text]]:
                value = mix(value ^ word)
            extra.append((value[0], int(words.lengths[at : at + counts[text]].sum())))
        ids = np.r_[ids, np.array([e[0] for e in extra], np.uint64)]
        lengths, owners = np.r_[lengths, [e[1] for e in extra]], np.r_[owners, short]
        order = np.argsort(owners, kind="stable")
        ids, lengths, owners = ids[order], lengths[order], owners[order]
    rank = (63 - np.minimum(lengths, 63)).astype(np.uint64)
    ids = (rank << np.uint64(56)) | (ids >> np.uint64(8))
    if common is not None and len(common) and len(ids):
        at = np.minimum(np.searchsorted(common, ids), len(common) - 1)
        ids = np.where(common[at] == ids, ids | _COMMON, ids)
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    return [np.unique(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _node(ids: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    with np.errstate(over="ignore"):
        value = mix(np.array([mix(ids).sum(dtype=np.uint64) ^ np.uint64(len(ids))], np.uint64))
    return int(value.view(np.int64)[0])


def _prefix(n: int, percent: int) -> int:
    """Shingles at the start of a set's order among which a near set has enough."""
    must = -(-percent * n // 100)
    return n - must + min(max(SHARED, n // SHARE), must)


def _near(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(values)], strict=True):
            if held and tuple(values[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(int(a), int(b - a)))
            last = tuple(values[a])
    if held:
        yield pa.Table.from_batches(held)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v.as_py(), dtype=np.uint64) for v in column]


def _links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all near pairs of the sets connect; one fewer than the connected sets."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []

    def link(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            root[a] = b
            links.append((i, j))

    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 16:
        for i in range(len(sets)):
            for j in range(i):
                small, large = sorted((sizes[i], sizes[j]))
                if 100 * small >= percent * large and find(i) != find(j):
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if _near(shared, sizes[i], sizes[j], percent):
                        link(i, j)
        return links
    # Shared shingles of all pairs at once, a slice of the shingles at a time.
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, useful = np.repeat(np.arange(len(sets)), sizes), np.cumsum(counts > 1) - 1
    kept = counts[place] > 1
    owner, column = owner[kept], useful[place[kept]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        shared += table @ table.T
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    for i, j in zip(*np.nonzero(np.tril(near, -1)), strict=True):
        link(int(i), int(j))
    return links


def _join_regions(regions: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` inside regions that fit one task each."""

    def join(batches):
        for group in _groups(batches, ["region"]):
            found = _links_within(_sets(group.column("ids")), percent) if group.num_rows > 1 else []
            if found:
                nodes = group.column("node").to_numpy()
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    placed = regions.repartition("region").sortWithinPartitions("region")
    return placed.mapInArrow(join, "a long, b long")


def _divide(large: DataFrame, percent: int, depth: int, leaf: int) -> DataFrame:
    """Place the documents of large regions around pivot documents.

    Rows with ``near`` set are links to a pivot.  The others are documents in
    their new regions: that of their nearest pivot, those of pivots at most
    2r farther, and an outer one for documents far from every pivot.
    """
    r = 1 - percent / 100

    def place(batches):
        for group in _groups(batches, ["region", "chunk"]):
            nodes, is_pivot = group.column("node").to_numpy(), group.column("pivot").to_numpy()
            sets = _sets(group.column("ids"))
            pivots = np.flatnonzero(is_pivot)
            region = np.uint64(group.column("region")[0].as_py() % (1 << 64))
            seeds = nodes[pivots].astype(np.int64).view(np.uint64)
            homes = mix(np.r_[mix(seeds ^ region), region ^ np.uint64(depth + 1)]).view(np.int64)
            out: list[tuple[int, int, int, float, int | None]] = []
            for row in np.flatnonzero(~is_pivot).tolist():
                own = sets[row]
                shared = np.array([len(np.intersect1d(own, sets[p], assume_unique=True)) for p in pivots.tolist()])
                totals = np.array([len(own) + len(sets[p]) for p in pivots.tolist()]) - shared
                far = 1 - shared / totals if len(pivots) else np.ones(0)
                nearest = far.min() if len(far) else 1.0
                for k in np.flatnonzero((far < 1) & (far <= nearest + 2 * r + 1e-9)).tolist():
                    linked = 100 * shared[k] >= percent * totals[k]
                    out.append((int(homes[k]), row, int(linked), float(far[k]), int(nodes[pivots[k]])))
                if nearest >= 1 - 2 * r - 1e-9:
                    out.append((int(homes[-1]), row, 0, 1.0, None))
            if out:
                region_ids, rows, linked, _, pivot = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(region_ids, pa.int64()),
                        pa.array(nodes[list(rows)]),
                        group.column("ids").combine_chunks().take(pa.array(rows)),
                        pa.array(np.array(linked, dtype=bool)),
                        pa.array(pivot, pa.int64()),
                        pa.array(np.full(len(rows), region).view(np.int64)),
                    ],
                    ["region", "node", "ids", "near", "center", "parent"],
                )

    chunks = F.ceil(F.col("size") / leaf).cast("int")
    spread = F.pmod(F.xxhash64("node", F.lit(depth)), F.col("size"))
    members = large.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks)).withColumn("pivot", F.lit(False))
    pivots = large.where(spread < PIVOTS).withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    columns = ["region", F.col("chunk").cast("long").alias("chunk"), "node", "ids", "pivot"]
    both = members.select(columns).union(pivots.withColumn("pivot", F.lit(True)).select(columns))
    placed = both.repartition("region", "chunk").sortWithinPartitions("region", "chunk")
    return placed.mapInArrow(place, "region long, node long, ids binary, near boolean, center long, parent long")


def _join_blocks(regions: DataFrame, percent: int, leaf: int) -> DataFrame:
    """Links inside large regions that pivots do not divide: every two blocks of documents meet in a task."""
    blocks = F.ceil(2 * F.col("size") / leaf).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda k: F.xxhash64("region", F.least(k, own), F.greatest(k, own))
    )
    return _join_regions(regions.select(F.explode(pairs).alias("region"), "node", "ids"), percent)


def _as_placed(regions: DataFrame) -> DataFrame:
    """Divided regions carry their sets already."""
    return regions


def _link_regions(
    members: DataFrame, with_sets: Callable[[DataFrame], DataFrame], percent: int, leaf: int, run: RunFolder
) -> DataFrame:
    """All links that the regions' near pairs need, however large a region is.

    ``members`` has ``region, node``; ``with_sets`` adds the shingle ids.
    """
    spark = members.sparkSession
    links = []
    for depth in range(MAX_DEPTH + 1):
        sizes = members.groupBy("region").agg(F.count("*").alias("size"))
        sizes.where(F.col("size") > leaf).write.parquet(run.path(f"large-{depth}"))
        large = spark.read.parquet(run.path(f"large-{depth}"))
        if large.isEmpty():
            links.append(_join_regions(with_sets(members), percent))
            break
        links.append(_join_regions(with_sets(members.join(large, "region", "left_anti")), percent))
        with_sets(members.join(large, "region", "left_semi")).write.parquet(run.path(f"sets-{depth}"))
        regions = spark.read.parquet(run.path(f"sets-{depth}")).join(large, "region")
        if depth == MAX_DEPTH:
            links.append(_join_blocks(regions, percent, leaf))
            break
        _divide(regions, percent, depth, leaf).write.parquet(run.path(f"divided-{depth}"))
        placed = spark.read.parquet(run.path(f"divided-{depth}"))
        links.append(placed.where("near").select(F.col("node").alias("a"), F.col("center").alias("b")))
        # A region whose every document is linked to its pivot holds nothing new.
        parts = placed.groupBy("parent", "region").agg(F.count("*").alias("part"), F.min("near").alias("done"))
        pairs = F.sum(F.when(F.col("done"), 0).otherwise(F.col("part").cast("double") * F.col("part")))
        work = parts.groupBy("parent").agg(pairs.alias("pairs")).join(large, F.col("parent") == F.col("region"))
        # Where windows copy so many documents that pivots save less than half the work, blocks do it at once.
        divided = F.col("pairs") < F.col("size") * F.col("size").cast("double") / 2
        work.select("parent", divided.alias("divided")).write.parquet(run.path(f"work-{depth}"))
        work = spark.read.parquet(run.path(f"work-{depth}"))
        whole = work.where("not divided").select(F.col("parent").alias("region"))
        links.append(_join_blocks(regions.join(whole, "region"), percent, leaf))
        going_on = parts.where("not done").join(work.where("divided"), "parent").select("parent", "region")
        members = placed.join(going_on, ["parent", "region"]).select("region", "node", "ids")
        with_sets = _as_placed
    return reduce(DataFrame.union, links)


def _common_shingles(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """Shingles that many sampled documents have near the start of their order."""

    def first_shingles(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), size)
            ids = np.concatenate([s[: 2 * _prefix(len(s), percent)] for s in sets] or [np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64))], ["id"])

    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sampled.mapInArrow(first_shingles, "id long").groupBy("id").count().where("count > 2")
    found = counts.orderBy(F.desc("count"), "id").limit(MAX_COMMON).select("id").toPandas()
    return np.sort(found["id"].to_numpy(dtype=np.int64).view(np.uint64))


def jaccard_components(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    leaf: int = LEAF,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents link when they share at least ``percent`` of the union of
    their shingles.  ``component_id`` is the smallest id that links reach.
    Texts without words have no shingles and link with nothing; a null id
    is linked like any other row but never names a component it shares.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    run = RunFolder(spark, "jaccard-join")
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Where a text is found again: under its id or, as null equals nothing in a join, its hash.
    docs = docs.withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    common = spark.sparkContext.broadcast(_common_shingles(docs, size, percent))

    def sign(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), size, common.value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("place"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([s[: _prefix(len(s), percent)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "place", "n_shingles", "node", "keys"],
            )

    signs = docs.mapInArrow(sign, "doc_id long, place long, n_shingles long, node long, keys array<long>")
    signs.write.parquet(run.path("signed"))
    signed = spark.read.parquet(run.path("signed"))
    keys = signed.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared.select("key").write.parquet(run.path("shared"))
    meeting = keys.join(spark.read.parquet(run.path("shared")), "key").distinct()
    meeting.write.parquet(run.path("meeting"))
    meeting = spark.read.parquet(run.path("meeting"))
    run.remove("shared")
    # Without the keys, which take most of its room and are done with.
    signed.drop("keys").write.parquet(run.path("nodes"))
    signed = spark.read.parquet(run.path("nodes"))
    run.remove("signed")
    # A near set may be smaller and so have to share less.
    least = F.floor(F.col("n_shingles") * (percent / 100))
    must = F.greatest(F.floor(least * (percent / 100)), F.lit(1))
    needed = F.least(must, F.greatest(F.lit(SHARED), F.floor(least / SHARE)))
    enough = meeting.groupBy("node", "n_shingles").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    meeting.join(enough.select("node"), "node").select("key", "node").write.parquet(run.path("close"))
    close = spark.read.parquet(run.path("close"))
    run.remove("meeting")
    # The smallest document around each shared shingle stands for the region.
    centers = close.groupBy("key").agg(F.min("node").alias("region"), F.max("node").alias("last")).where("region <> last")
    members = close.join(centers, "key").select("region", "node").distinct()
    members.write.parquet(run.path("members"))
    members = spark.read.parquet(run.path("members"))
    run.remove("close")
    signed.groupBy("node").agg(F.min("place").alias("place")).join(members.select("node").distinct(), "node").write.parquet(run.path("owners"))
    owners = spark.read.parquet(run.path("owners"))

    def gather(batches):
        seen: set[int] = set()  # rows that repeat id and text have one set
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), size, common.value)
            right = []
            for k, node in enumerate(batch.column("node").to_pylist()):
                if node not in seen and _node(sets[k]) == node:
                    seen.add(node)
                    right.append(k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("regions").take(pa.array(right, pa.int64())),
                    batch.column("node").take(pa.array(right, pa.int64())),
                    pa.array([sets[k].tobytes() for k in right], pa.binary()),
                ],
                ["regions", "node", "ids"],
            )

    def with_sets(part: DataFrame) -> DataFrame:
        """Hash the texts of the regions' documents again, rather than keep every document's set."""
        wanted = part.groupBy("node").agg(F.collect_list("region").alias("regions")).join(owners, "node")
        # Merged at every size: the list of wanted texts grows with the corpus, and a merge can spill.
        sets = docs.join(wanted.hint("merge"), "place").select("text", "node", "regions")
        sets = sets.mapInArrow(gather, "regions array<long>, node long, ids binary")
        return sets.select(F.explode("regions").alias("region"), "node", "ids")

    links = _link_regions(members, with_sets, percent, leaf, run)
    components = connected_components(links)
    placed = signed.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Read back, so that the join may split the rows of a large component over tasks.
    names.write.parquet(run.path("names"))
    named = placed.join(spark.read.parquet(run.path("names")), "component", "left")
    alone = F.col("n_shingles") == 0
    return named.select(
        F.col("doc_id").alias(doc_id),
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_components(spark.read.parquet(f"{tables}/documents.parquet"))
