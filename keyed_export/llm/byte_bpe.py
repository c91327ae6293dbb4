"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once by the caller's Spark driver and broadcast (a
vocabulary has a fixed size), so executors need no copy of it.  Long texts
are cut where the split pattern can never match across, which keeps the
regular-expression engine's work bounded without changing a single token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.workers import prepare_workers

#: How a text is split before merging bytes; no match holds white space after its first character,
#: unless it is white space only.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters encoded in one call, up to the next safe cut.
CHUNK_CHARS = 1 << 16
#: White-space runs from this length on are encoded as one piece, past the pattern's backtracking.
LONG_RUN = 1 << 12

_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SAFE_CUT = re.compile(r"\S(?=[ \t\n\r])")
_LONG_SPACES = re.compile(f"[{_SPACES}]{{{LONG_RUN},}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut a text only between a non-space and a following white space."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size - 1)
        if cut is None:
            break
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:] if at else text


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import tiktoken

        self._words = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; text that looks like a special token is ordinary text."""
        ids = [np.zeros(0, np.uint32)]
        for chunk in safe_chunks(text):
            at = 0
            for run in _LONG_SPACES.finditer(chunk) if len(chunk) >= LONG_RUN else ():
                # The pattern leaves a run's last white space to what follows it.
                end = run.end() - (run.end() < len(chunk))
                if run.start() > at:
                    ids.append(self._words.encode_to_numpy(chunk[at : run.start()], disallowed_special=()))
                ids.append(self._whole.encode_to_numpy(chunk[run.start() : end], disallowed_special=()))
                at = end
            ids.append(self._words.encode_to_numpy(chunk[at:] if at else chunk, disallowed_special=()))
        return np.concatenate(ids).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes that the ids stand for; they need not be valid UTF-8."""
        return self._words.decode_bytes(ids)


_CODERS: dict[int, ByteBpe] = {}


def _coder(ranks) -> ByteBpe:
    """One coder for each worker process and broadcast vocabulary."""
    if ranks.value["key"] not in _CODERS:
        _CODERS[ranks.value["key"]] = ByteBpe(ranks.value["ranks"])
    return _CODERS[ranks.value["key"]]


def byte_bpe_functions(
    spark: SparkSession, rank_file: str
) -> tuple[Callable[[Column | str], Column], Callable[[Column | str], Column]]:
    """Column functions ``encode(text) -> array<int>`` and ``decode(ids) -> binary``.

    A null or empty text has no tokens; null ids decode to no bytes.
    """
    prepare_workers(spark)
    table = read_ranks(rank_file)
    ranks = spark.sparkContext.broadcast({"key": hash(frozenset(table.items())), "ranks": table})

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks)
        found = [coder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(ranks)
        return pa.array([coder.decode(i.as_py() or []) for i in ids], type=pa.binary())

    return encode, decode


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids; a column already called ``ids`` is replaced."""
    encode, _ = byte_bpe_functions(df.sparkSession, rank_file)
    return df.withColumn(ids, encode(F.col(text)))


def decode_tokens(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for."""
    _, decode = byte_bpe_functions(df.sparkSession, rank_file)
    return df.withColumn(decoded, decode(F.col(ids)))


def default_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes, per document.

    ``ids_sha256`` is over the decimal ids joined by one space.  A null text
    counts as empty.
    """
    rank_file = default_rank_file()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = decode_tokens(encode_texts(docs, rank_file), rank_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
