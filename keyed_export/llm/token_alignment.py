"""Alignment of two tokenizers' tokens, and how often their ids go together.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, a
group of tokens is closed; between two such places the tokens only overlap.
A range of bytes, taken alone, is a fragment: an open start, closed groups
and an open end.  Joining neighbouring fragments is associative, so the parts
of a very long text are aligned in different tasks and joined in a tree.
"""

from __future__ import annotations

import json
import os
import pickle
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.byte_bpe import ByteBpe
from keyed_export.llm.shingles import batch_slices
from keyed_export.llm.workers import prepare_workers
from keyed_export.session import RunFolder

BYTE_BPE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of a text that are encoded together, up to the next safe cut, and bytes aligned together.
PART_CHARS, RANGE_BYTES = 1 << 16, 1 << 14
#: Neighbouring fragments that one task joins at a time.
FAN = 8
#: Pairs of ids whose counts are broadcast, at most; the others are joined by a shuffle.
FREQUENT_PAIRS = 1 << 20

#: Before a space neither tokenizer joins it to what precedes it.  One more character must follow the space.
_SAFE_CUT = re.compile(r"\S(?= .)", re.DOTALL)
_PIECE_SPACE = "▁"


class Tokens(NamedTuple):
    """Ids of both tokenizers' tokens in order, and the byte of the text at which each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def between(self, first: int, last: int) -> Tokens:
        """The tokens that end after byte ``first`` and not after ``last``."""
        a, b = (slice(*np.searchsorted(e, [first, last], side="right")) for e in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other, strict=True)))


_NOTHING = Tokens(*(np.zeros(0, np.int64),) * 4)


class Fragment(NamedTuple):
    """Aligned tokens of a byte range.

    ``head`` holds the tokens up to the first place where both kinds end, or
    is None where there is no such place; ``tail`` those after the last.
    ``groups`` are the closed groups in between as text, ``links`` their
    overlapping tokens as ``a << 32 | b``, and ``sizes`` how many groups,
    first and second tokens they have.
    """

    head: Tokens | None
    groups: list[str]
    links: list[np.ndarray]
    sizes: np.ndarray
    tail: Tokens

    def then(self, right: Fragment) -> Fragment:
        """This fragment and the one after it as one."""
        if right.head is None:
            return self._replace(tail=self.tail.then(right.tail))
        middle = self.tail.then(right.head)
        if self.head is None:
            return right._replace(head=middle)
        text, links, sizes = close_groups(middle)
        groups, found = [*self.groups, text, *right.groups], [*self.links, links, *right.links]
        return Fragment(self.head, groups, found, self.sizes + sizes + right.sizes, right.tail)


def close_groups(tokens: Tokens) -> tuple[str, np.ndarray, np.ndarray]:
    """Text, links and sizes of complete groups; the text is ``a1,a2|b1;`` for each."""
    if not len(tokens.a):
        return "", np.zeros(0, np.int64), np.zeros(3, np.int64)
    a, a_ends, b, b_ends = tokens
    # Between two neighbouring ends lies the overlap of exactly one token of each kind.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # two sorted runs, which this order merges
    ends = ends[np.r_[True, ends[1:] > ends[:-1]]]
    links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
    closing = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
    last_a = np.flatnonzero(closing)
    last_b = np.searchsorted(b_ends, a_ends[last_a])
    # In the text, a group's second tokens follow its first, so each token moves on by the others before it.
    places_a = np.arange(len(a)) + np.r_[0, last_b + 1][np.searchsorted(last_a, np.arange(len(a)))]
    places_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[last_a], marks_b[last_b] = 1, 2
    order = np.empty(len(a) + len(b), np.int64)
    order[places_a], order[places_b] = 3 * a + marks_a, 3 * b + marks_b
    return "".join(_marked(int(order.max()) + 1)[order].tolist()), links, np.array([len(last_a), len(a), len(b)])


_MARKED = np.zeros(0, object)


def _marked(size: int) -> np.ndarray:
    """Every id as text with each of the marks that may follow it."""
    global _MARKED
    if len(_MARKED) < size:
        _MARKED = np.array([f"{k}{mark}" for k in range(size // 3 + 1) for mark in ",|;"], object)
    return _MARKED


def fragment_of(tokens: Tokens, first: bool) -> Fragment:
    """The tokens that end in one byte range; ``first`` if the text starts there."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(_NOTHING if first else None, [], [], np.zeros(3, np.int64), tokens)
    start = -1 if first else common[0]
    text, links, sizes = close_groups(tokens.between(start, common[-1]))
    return Fragment(tokens.between(-1, start), [text], [links], sizes, tokens.between(common[-1], 1 << 62))


def join_fragments(fragments: list[Fragment]) -> Fragment:
    """Join neighbours pairwise until one fragment is left."""
    while len(fragments) > 1:
        fragments = [reduce(Fragment.then, fragments[k : k + 2]) for k in range(0, len(fragments), 2)]
    return fragments[0]


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``.json`` file whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Such files write visible Latin-1 characters as they are and other bytes from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    made = set(merged)
    vocabulary = sorted((token for token in model["vocab"] if set(token) <= set(byte_of) and (len(token) == 1 or token in made)), key=model["vocab"].get)
    if vocabulary[256:] != merged:
        raise ValueError(f"{path}: ids are not in the order of the merges")
    return {bytes(map(byte_of.get, token)): model["vocab"][token] for token in vocabulary}


class Aligner:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b) that adds a space before the text."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes) -> None:
        import sentencepiece

        self._a = ByteBpe(ranks)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace(_PIECE_SPACE, " ").encode()
            for k, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._b_sizes = np.array([len(t) for t in self._b_bytes], np.int64)

    def encode(self, parts: list[str], starts: list[int]) -> Iterator[Tokens | None]:
        """Tokens of parts that start with a space, at the given bytes; None where a token changes the text."""
        # The model puts the space back itself.
        pieces = self._b.encode([part[1:] for part in parts], num_threads=1)
        for part, start, b in zip(parts, starts, pieces, strict=True):
            a, raw = self._a.encode(part).astype(np.int64), part.encode()
            if self._a.decode(a.tolist()) != raw or b"".join(map(self._b_bytes.__getitem__, b)) != raw:
                yield None
            else:
                b = np.array(b, np.int64)
                yield Tokens(a, start + np.cumsum(self._a_sizes[a]), b, start + np.cumsum(self._b_sizes[b]))

    def align(self, parts: list[str], starts: list[int]) -> Iterator[Fragment | None]:
        """The fragment of each part, joined from those of its byte ranges."""
        for tokens, start in zip(self.encode(parts, starts), starts, strict=True):
            if tokens is None:
                yield None
                continue
            cuts = [*range(start, int(tokens.a_ends[-1]), RANGE_BYTES), int(tokens.a_ends[-1])]
            yield join_fragments([fragment_of(tokens.between(a, b), a == 0) for a, b in zip(cuts, cuts[1:], strict=False)])


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(files: Broadcast) -> Aligner:
    """One aligner for each worker process and pair of tokenizers."""
    if files.value["key"] not in _ALIGNERS:
        _ALIGNERS[files.value["key"]] = Aligner(files.value["ranks"], files.value["pieces"])
    return _ALIGNERS[files.value["key"]]


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text, with a space put before it, where neither tokenizer has a token that crosses the cut."""
    text, at = " " + text, 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size - 1)
        if cut is None:
            break
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


_ALIGNED = {
    "row": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
}
_ALIGNED_SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
)


def _finish(rows: pa.Array, ids: pa.Array, fragments: list[Fragment | None]) -> pa.RecordBatch:
    """One row for each document, from the fragment of its whole text; None is a text without tokens."""
    nothing = Fragment(None, [], [], np.zeros(3, np.int64), _NOTHING)
    columns = []
    for fragment in (f or nothing for f in fragments):
        links = np.concatenate([np.zeros(0, np.int64), *fragment.links])
        pairs, times = np.unique(links, return_counts=True)
        n_groups, n_a, n_b = fragment.sizes.tolist()
        columns.append((n_a, n_b, n_groups, len(links), "".join(fragment.groups)[:-1], pairs, times))
    arrays = [pa.array(c, kind) for c, kind in zip(zip(*columns, strict=True), list(_ALIGNED.values())[2:], strict=True)]
    return pa.RecordBatch.from_arrays([rows, ids, *arrays], list(_ALIGNED))


def align_texts(
    df: DataFrame, byte_bpe_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """Tokens of both tokenizers, aligned, for every row.

    Returns ``row`` (a number of its own for each row), ``doc_id``, the
    numbers of first (``n_a``) and second (``n_b``) tokens, groups and links,
    ``groups`` (``a1,a2|b1;a3|b2,b3``), and the distinct linked ``pairs`` of
    ids (``a << 32 | b``) with how many ``times`` each occurs.  A link is two
    tokens that share bytes.  Texts that are null or empty, or that a
    tokenizer does not keep byte by byte, have no tokens.  Other columns are
    left out.  Both files are read once, on the Spark driver.  Texts of over
    ``part_chars`` characters are spread over tasks.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    run = RunFolder(spark, "token-alignment")
    ranks = read_vocabulary(byte_bpe_file)
    with open(piece_file, "rb") as file:
        pieces = file.read()
    files = spark.sparkContext.broadcast({"key": hash((frozenset(ranks.items()), pieces)), "ranks": ranks, "pieces": pieces})

    def align_whole(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text", 1 << 19)):
            texts = batch.column("text").to_pylist()
            filled = [k for k, t in enumerate(texts) if t]
            found = dict(zip(filled, _aligner(files).align([" " + texts[k] for k in filled], [0] * len(filled)), strict=True))
            yield _finish(batch.column("row"), batch.column("doc_id"), [found.get(k) for k in range(len(texts))])

    def cut(batches):
        for batch in batches:
            for row, doc, body in zip(*(batch.column(c) for c in ("row", "doc_id", "text")), strict=True):
                start = 0
                for number, part in enumerate(text_parts(body.as_py(), part_chars)):
                    yield pa.RecordBatch.from_pylist([{"row": row.as_py(), "doc_id": doc.as_py(), "part": number, "start": start, "text": part}], _PARTS)
                    start += len(part.encode())

    def align_parts(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text", 1 << 19)):
            found = _aligner(files).align(batch.column("text").to_pylist(), batch.column("start").to_pylist())
            packed = pa.array([_pack(f) for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "part")), packed], _FRAGMENTS.names)

    numbered = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    long = F.length("text") > part_chars
    # Long texts get numbers below 0, as the two jobs need not number rows alike.
    parts = numbered.where(long).withColumn("row", -1 - F.col("row"))
    parts.mapInArrow(cut, "row long, doc_id long, part long, start long, text string").write.parquet(run.path("parts"))
    parts = spark.read.parquet(run.path("parts"))
    last = parts.agg(F.max("part")).first()[0] or 0
    fragments = parts.repartition("row", "part").mapInArrow(align_parts, _FRAGMENTS_SCHEMA)
    while last:
        placed = fragments.withColumn("place", F.floor(F.col("part") / FAN)).repartition("row", "place")
        fragments = placed.sortWithinPartitions("row", "part").mapInArrow(_join_places, _FRAGMENTS_SCHEMA)
        last //= FAN
    return numbered.where(~long).mapInArrow(align_whole, _ALIGNED_SCHEMA).union(fragments.mapInArrow(_finish_packed, _ALIGNED_SCHEMA))


_PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("start", pa.int64()), ("text", pa.string())])
_FRAGMENTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("fragment", pa.binary())])
_FRAGMENTS_SCHEMA = "row long, doc_id long, part long, fragment binary"


def _pack(fragment: Fragment | None) -> bytes | None:
    return None if fragment is None else zlib.compress(pickle.dumps(fragment), 1)


def _unpack(packed: bytes | None) -> Fragment | None:
    return None if packed is None else pickle.loads(zlib.decompress(packed))


def _join_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the fragments of each row that stand in one place; a text that a tokenizer changes has none."""
    held, key = [], None

    def joined() -> pa.RecordBatch:
        row, doc, place = key
        whole = None if None in held else _pack(join_fragments([_unpack(f) for f in held]))
        return pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc, "part": place, "fragment": whole}], _FRAGMENTS)

    for batch in batches:
        for row, doc, part, fragment in zip(*(batch.column(c) for c in _FRAGMENTS.names), strict=True):
            own = (row.as_py(), doc.as_py(), part.as_py() // FAN)
            if held and own != key:
                yield joined()
                held = []
            key = own
            held.append(fragment.as_py())
    if held:
        yield joined()


def _finish_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            yield _finish(row.column("row"), row.column("doc_id"), [_unpack(row.column("fragment")[0].as_py())])


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: how many links hold each pair of ids, and whether no pair with its second id has more."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.pairs", "link.times")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", second).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned rows, which must be a stored table.

    ``count_sum`` adds up, over a row's links, how many links of the whole
    table hold the same pair; ``n_best`` counts links whose pair is the most
    frequent one of its second id, or as frequent.  Pairs that make up at
    least one in ``frequent_pairs`` of all links, of which there can be no
    more than that, are looked up in a broadcast table.  The others are
    joined, and none of those is frequent enough to fill a task.
    """
    spark = aligned.sparkSession
    run = RunFolder(spark, "link-counts")
    count_links(aligned).write.parquet(run.path("pairs"))
    counts = spark.read.parquet(run.path("pairs"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * frequent_pairs >= total
    table = counts.where(frequent).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    @F.arrow_udf("n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        names, numbers, best = known.value
        ends = np.r_[0, np.cumsum([len(p) for p in pairs], dtype=np.int64)]
        values, repeats = (a.flatten().to_numpy(zero_copy_only=False) for a in (pairs, times))
        at = np.minimum(np.searchsorted(names, values), max(len(names) - 1, 0))
        found = names[at] == values if len(names) else np.zeros(len(values), bool)
        sums = []
        for weights in (best, numbers):
            weighted = np.where(found, weights[at] * repeats, 0) if len(names) else np.zeros(len(values), np.int64)
            running = np.r_[0, np.cumsum(weighted, dtype=np.int64)]
            sums.append(pa.array(running[ends[1:]] - running[ends[:-1]]))
        rare = pa.StructArray.from_arrays([pa.array(values[~found]), pa.array(repeats[~found])], ["pair", "times"])
        bounds = np.r_[0, np.cumsum(~found)][ends]
        return pa.StructArray.from_arrays([*sums, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rare)], ["n_best", "count_sum", "rare"])

    looked_up = aligned.withColumn("_found", look_up("pairs", "times")).drop("pairs", "times")
    looked_up.write.parquet(run.path("rows"))
    rows = spark.read.parquet(run.path("rows"))
    rare = rows.select("row", F.explode("_found.rare").alias("link")).select("row", "link.pair", "link.times")
    joined = rare.join(counts.where(~frequent), "pair").groupBy("row")
    others = joined.agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    return rows.join(others, "row", "left").select(
        *(c for c in rows.columns if c != "_found"),
        (F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )


def align_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers and a digest of every document's aligned tokens, with the files in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    aligned = align_texts(docs, os.path.join(folder, BYTE_BPE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    run = RunFolder(spark, "aligned-documents")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(run.path("aligned"))
    return with_link_counts(spark.read.parquet(run.path("aligned"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
