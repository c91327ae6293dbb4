"""How the sources of each language differ in the words that they use.

Copies are the same text again, so texts are collapsed first: each distinct
text of a language is kept once, with the number of documents that every
source has of it.  It is split into terms once, and its counts are added as
often as it occurs.  Pairs of sources are compared on the terms that they
have; the many that they lack all share one smoothed probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyed_export.llm.workers import prepare_workers
from keyed_export.session import RunFolder

#: A term is compared in a language that has it in this many documents.
MIN_DOCUMENTS = 30
#: Added to every count, so that a term which a source lacks has a probability as well.
SMOOTHING = 5
#: Probabilities are whole numbers of this part of one, rounded down, plus 1.
SCALE = 1_000_000_000
#: Terms reported for each source.
TOP_TERMS = 50

#: ASCII letters in lower case; every other ASCII byte parts terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Bytes split at once, and counted terms held before they are passed on.
_PIECE, _HELD = 1 << 22, 200_000


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded piece at a time: runs of letters and non-ASCII characters, A-Z lower-cased."""
    raw, at = text.encode().translate(_TERM_BYTES), 0
    while len(raw) - at > _PIECE:
        end = raw.find(b" ", at + _PIECE)
        if end < 0:
            break
        yield raw[at:end].split()
        at = end
    yield raw[at:].split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that have it, by language and source."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            holders = documents[lang, source]
            columns = [
                pa.array([lang]).take(pa.array([0] * len(terms), pa.int32())),
                pa.array([source]).take(pa.array([0] * len(terms), pa.int32())),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(found.values(), pa.int64()),
                pa.array([holders[t] for t in terms], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, text, sources in zip(*(batch.column(c) for c in ("lang", "text", "sources")), strict=True):
            lang, sources = lang.as_py(), sources.as_py()
            found: Counter = Counter()
            for terms in terms_of(text.as_py()):
                found.update(terms)
            for source in sources:
                n, of = source["n"], (lang, source["source"])
                counts[of].update(found if n == 1 else {t: n * c for t, c in found.items()})
                documents[of].update(found.keys() if n == 1 else dict.fromkeys(found, n))
                if sum(map(len, counts.values())) > _HELD:
                    yield from flush()
    yield from flush()


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Each distinct ``text`` of a ``lang`` once, with ``sources``: how many documents each source has of it.

    Copies are counted before they are shuffled, so a text with very many is
    one row per task; texts meet by digest and are shuffled once.
    """
    keyed = docs.withColumn("digest", F.md5(F.col("text").cast("binary")))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = keyed.where("text <> ''").groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability in whole parts of ``SCALE``, exact at any count."""
    wide = [F.coalesce(c, F.lit(0)).cast("decimal(20,0)") for c in (n, total, terms)]
    return 1 + F.call_function(
        "div", (wide[0] + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), wide[1] + SMOOTHING * wide[2]
    )


def source_divergence(
    df: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    With ``part`` ``pair``, ``item`` is another source and ``value`` the sum,
    over the language's terms, of the differences in probability; every pair
    is given.  With ``part`` ``term``, ``item`` is a term that the source has
    more often than its language, by ``value``; the first ``top`` are given.
    Ranks start at 1, larger values first, then by item.  A null text,
    language or source is an empty one.  Sources without terms are compared
    too; a language without frequent terms has pairs of value 0.  Other
    columns are ignored, and an empty table gives no rows.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    run = RunFolder(spark, "source-divergence")
    columns = {"lang": lang, "source": source, "text": text}
    docs = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    counted = collapsed_texts(docs).mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    summed.write.parquet(run.path("counts"))
    counts = spark.read.parquet(run.path("counts"))

    frequent = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    frequent = frequent.where(F.col("documents") >= min_documents).select("lang", "term", "lang_n")
    frequent.write.parquet(run.path("terms"))
    frequent = spark.read.parquet(run.path("terms"))
    # One row per source and language.
    langs = frequent.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    kept = counts.join(frequent, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))
    groups.write.parquet(run.path("groups"))
    groups = spark.read.parquet(run.path("groups"))
    own = _share(F.col("n"), F.col("total"), F.col("terms"))
    kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", own.alias("p"), "none", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    ).write.parquet(run.path("shares"))
    shares = spark.read.parquet(run.path("shares"))

    marking = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = _ranked(marking).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    pairs = _ranked(_pair_differences(shares, groups)).withColumn("part", F.lit("pair"))
    return terms.unionByName(pairs).select("lang", "source", "part", "item", "value", "rank")


def _pair_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of every two sources of a language, from the terms that they have.

    Every term starts with the difference of two sources that both lack it.
    That is corrected for the terms that one of them has, then for those that
    both have.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    apart = F.abs(F.col("none") - F.col("other_none"))
    lacking = groups.join(other, "lang").where("source <> item")
    lacking = lacking.select("lang", "source", "item", (F.coalesce("terms", F.lit(0)) * apart).alias("value"))
    # Terms with one probability are compared with a source that lacks them at once.
    levels = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("terms"))
    one = levels.join(other, "lang").where("source <> item")
    one = one.select("lang", "source", "item", (F.col("terms") * (F.abs(F.col("p") - F.col("other_none")) - apart)).alias("value"))
    second = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    change = (
        F.abs(F.col("p") - F.col("other_p"))
        - F.abs(F.col("p") - F.col("other_none"))
        - F.abs(F.col("none") - F.col("other_p"))
        + apart
    )
    # Added up per pair where the rows meet, so only one row per pair and task is shuffled.
    both = shares.join(second, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    turned = [part.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for part in (one, both)]
    parts = lacking.union(one).union(both).union(turned[0]).union(turned[1])
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of ``documents`` differ, by language."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
