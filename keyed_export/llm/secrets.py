"""Secrets in texts: known patterns, and strings that nothing around them explains.

Three patterns find assigned passwords and keys, access keys and long
hexadecimal runs.  Other strings that follow a sensitive word are measured:
zstandard compresses the surrounding text with and without the string, primed
with the words that stand around sensitive words in the whole corpus.  What a
string adds is what it holds that neither explains.  Words and placeholders
add little; a random string adds nearly all of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.shingles import batch_slices
from keyed_export.llm.workers import prepare_workers
from keyed_export.session import RunFolder

#: Kinds of spans, in the order in which equal starts are listed; the last is found by compression.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

#: Words after which a string may be a secret.
_SENSITIVE = re.compile(
    r"passw(?:or)?d|passphrase|passwort|contraseña|mot de passe|\bpwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key"
    r"|\bauth|bearer|credential|signature|webhook",
    re.IGNORECASE,
)
#: A string that may be a secret begins within REACH characters after such a word.
_STRING, REACH = re.compile(r"[A-Za-z0-9+/][A-Za-z0-9+/_.=~!@#$%^&*-]{11}"), 48
_REST = re.compile(r"[A-Za-z0-9+/_.=~!@#$%^&*-]*")
#: Characters of the surrounding text on either side that a string is measured against.
AROUND = 256
#: Words from all documents that prime the compression, the most frequent ones.
DICTIONARY_WORDS = 500
#: Words that code and notes often have near credentials; they prime the compression where a corpus has few such places.
COMMON_WORDS = (
    "self return import from class value values string number count index items result response request client server "
    "session user username password secret token config settings options default environment process header headers "
    "authorization bearer content type application json data name path file host port connect timeout database query key "
    "access private public certificate signature version update create delete example test local development production "
    "changeme placeholder your here insert none null true false https http www com org the and for with that this from have "
    "not are was will can should information authentication communication organisation international documentation"
).split()
#: A string is reported if it adds this many bytes, and this many for each of its characters.
LEAST_BYTES, LEAST_SHARE = 10, 0.88

_SPANS = "array<struct<kind: string, start: int, end: int>>"
_STRINGS = "array<struct<start: int, end: int, value: string, around: string>>"


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the three patterns, in order."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def sensitive_strings(text: str, known: list[tuple[int, int, str]]) -> Iterator[dict]:
    """Strings after sensitive words, outside the known spans, with the text around them."""
    done, ahead = 0, iter(known)
    span = next(ahead, None)
    for word in _SENSITIVE.finditer(text):
        at = max(word.end(), done)
        string = _STRING.search(text, at, min(len(text), word.end() + REACH + 12))
        if string is None:
            continue
        start, done = string.start(), _REST.match(text, string.end()).end()
        while span and span[1] <= start:
            span = next(ahead, None)
        if span is None or span[0] >= done:
            value = text[start:done]
            # The string itself may stand there again, which makes it no less of a secret.
            around = (text[max(0, start - AROUND) : start] + "\n" + text[done : done + AROUND]).replace(value, "")
            yield {"start": start, "end": done, "value": value, "around": around}


class NoveltyMeter:
    """Measures strings by what they add to a dictionary of known words and the text around them.

    The words stand in the compressed text itself, so they also tell how
    frequent each letter is, and an unknown word adds less than random letters.
    """

    def __init__(self, words: list[str]) -> None:
        import zstandard

        self._compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self._known = " ".join([*reversed(words), *COMMON_WORDS, ""])

    def added_bytes(self, value: str, around: str) -> int:
        """Compressed bytes that ``value`` adds."""
        known = (self._known + around).encode()
        return len(self._compressor.compress(known + value.encode())) - len(self._compressor.compress(known))

    def is_novel(self, value: str, around: str) -> bool:
        """Whether a string adds enough to be a secret."""
        return self.added_bytes(value, around) >= max(LEAST_BYTES, LEAST_SHARE * len(value))


def surrounding_words(strings: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The words that most documents have around sensitive strings, most frequent first.

    Only words of letters and underscores count, so a secret that stands in
    many copies of a document does not explain itself.
    """
    around = F.flatten(F.transform("strings", lambda s: F.split(s["around"], r"[^\p{L}\p{N}+/_.=~!@#$%^&*-]+")))
    words = strings.select(F.explode(F.array_distinct(around)).alias("word")).where(F.col("word").rlike(r"^[\p{L}_]{3,24}$"))
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [row["word"] for row in counted.collect()]


def find_secrets(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start`` and ``end`` in code points, in order.

    Every row is scanned as it is, so copies and repeated ids each get their
    own.  A null or empty text has no spans.  Other columns are left out.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    run = RunFolder(spark, "secrets")

    def scan(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            spans, strings = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                spans.append([{"kind": kind, "start": start, "end": end} for start, end, kind in known])
                strings.append(list(sensitive_strings(text, known)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _span_type), pa.array(strings, _string_type)], ["doc_id", "spans", "strings"])

    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(scan, f"doc_id {id_type}, spans {_SPANS}, strings {_STRINGS}").write.parquet(run.path("scanned"))
    scanned = spark.read.parquet(run.path("scanned"))
    words = spark.sparkContext.broadcast(surrounding_words(scanned))

    @F.arrow_udf(_SPANS)
    def novel(strings: pa.Array) -> pa.Array:
        meter = NoveltyMeter(words.value)
        return pa.array(
            [[{"kind": "novel", "start": s["start"], "end": s["end"]} for s in row or () if meter.is_novel(s["value"], s["around"])] for row in strings.to_pylist()],
            _span_type,
        )

    found = F.when(F.size("strings") > 0, novel("strings")).otherwise(F.array().cast(_SPANS))
    # Spans of one start are in the order of their kinds already.
    in_order = F.array_sort(
        F.concat("spans", found), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(_rank(a) - _rank(b))
    )
    return scanned.select(F.col("doc_id").alias(doc_id), in_order.alias("spans"))


_span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_string_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("around", pa.string())]))


def _rank(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("int")


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers of known secrets and all spans as ``kind:start:end``, for every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    numbers = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *numbers, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
