"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting (term, document, position) for every training word
that the benchmark uses.  A test passage is looked up by its rarest terms:
their postings, shifted by each term's offset in the test item, must meet at
one place in a document.  Only places where they do are compared word by word.
Where they only come close, the passage is reported as a near match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyed_export.llm.expressions import lower_ascii
from keyed_export.session import RunFolder

WINDOW = 10
#: Terms of each test passage whose postings are intersected, rarest first.
PROBES = 2
#: Words that the rarest terms may be out of place in a proximity match.
SLACK = 4

#: Columns that tell documents apart.
ROW = ("_row", "_other")

_NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NO_WORD), lambda w: w != "")


def _keyed(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows told apart by id and text, so that repeated ids do no harm, as ``_row`` and ``_other``: two hashes, as one is not enough for very many."""
    other = F.xxhash64(F.lit("other"), F.col(text), F.col(doc_id))
    return df.withColumns({"_row": F.xxhash64(F.col(doc_id), F.col(text)), "_other": other})


def build_index(documents: DataFrame, items: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write and return the postings ``term, _row, _other, position`` of all terms that ``items`` use."""
    terms = items.select(F.explode("words").alias("term")).distinct()
    rows = _keyed(documents, doc_id, text).select(*ROW, F.posexplode(words_of(F.col(text))).alias("position", "term"))
    rows.join(terms, "term").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def benchmark_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct test items with a word, as ``item``, ``item_id`` and ``words``."""
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
    return items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words"))


def rarest_terms(items: DataFrame, index: DataFrame, window: int, probes: int) -> DataFrame:
    """Distinct ``term, item, offset, needed``: the rarest terms of every passage of every item."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.posexplode("words").alias("offset", "term")).join(counts, "term", "left")
    ranked = placed.groupBy("item").agg(
        F.array_sort(
            F.collect_list(F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))
        ).alias("terms")
    )
    first_places = F.sequence(F.lit(1), F.greatest(F.size("terms") - (window - 1), F.lit(1)))

    def rarest(start: Column) -> Column:
        passage = F.transform(F.slice("terms", start, window), lambda t: F.struct(t["n"], t["offset"], t["term"]))
        return F.slice(F.array_sort(passage), 1, probes)

    found = ranked.select("item", F.size("terms").alias("length"), F.explode(F.array_distinct(F.flatten(F.transform(first_places, rarest)))).alias("p"))
    return found.select("p.term", "item", "p.offset", F.least("length", F.lit(probes)).alias("needed"))


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    probes: int = PROBES,
    slack: int = SLACK,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every place where a document holds ``window`` consecutive words of a test item, or nearly does.

    Returns ``_row`` and ``_other`` (hashes of the document's id and text),
    ``item_id``, ``match``, ``first`` and ``last`` (word positions, from 0).
    An item shorter than ``window`` must stand there whole to be a
    ``phrase``.  Where a document holds none of an item's phrases, but its
    rarest terms at most some ``slack`` words out of place, that is a
    ``proximity`` match.  Texts without words match nothing.

    Every word at a possible place is a row of its own, so memory does not
    grow with the number of places in a text or with the length of an item.
    """
    spark = documents.sparkSession
    run = RunFolder(spark, "positional-index")
    benchmark_items(benchmark).write.parquet(run.path("items"))
    items = spark.read.parquet(run.path("items"))
    index = build_index(documents, items, run.path("postings"), doc_id, text)
    # Postings shifted by their offset in the item meet where the item would start.
    shifted = index.join(rarest_terms(items, index, window, probes), "term")
    shifted = shifted.select(*ROW, "item", "offset", "needed", (F.col("position") - F.col("offset")).alias("start"))
    shifted.write.parquet(run.path("shifted"))
    shifted = spark.read.parquet(run.path("shifted"))
    meeting = shifted.groupBy(*ROW, "item", "start").agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
    meeting.where("found >= needed").select(*ROW, "item", "start").write.parquet(run.path("places"))
    places = spark.read.parquet(run.path("places"))

    suspects = _keyed(documents, doc_id, text).join(places.select(*ROW).distinct(), [*ROW], "left_semi")
    words = suspects.select(*ROW, words_of(F.col(text)).alias("words")).dropDuplicates([*ROW])
    words = words.select(*ROW, F.posexplode("words").alias("position", "term"))
    wanted = places.join(items.select("item", F.posexplode("words").alias("k", "term")), "item")
    wanted = wanted.select(*ROW, "item", "start", "k", "term", (F.col("start") + F.col("k")).alias("position"))
    found = words.join(wanted, [*ROW, "position", "term"]).select(*ROW, "item", "start", "k")
    # Words that follow one another keep their distance to their rank.
    order = Window.partitionBy(*ROW, "item", "start").orderBy("k")
    runs = found.withColumn("run", F.col("k") - F.row_number().over(order)).groupBy(*ROW, "item", "start", "run")
    runs = runs.agg(F.min("k").alias("first"), F.max("k").alias("last"))
    names = items.select("item", "item_id", F.least(F.lit(window), F.size("words")).alias("least"))
    phrases = runs.join(names, "item").where("last - first + 1 >= least").select(
        *ROW, "item", "item_id", F.lit("phrase").alias("match"), (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("last")).alias("last"),
    )
    phrases.write.parquet(run.path("phrases"))
    phrases = spark.read.parquet(run.path("phrases"))

    # Starts that differ by less than the slack share one of two neighbouring stretches.
    stretch = F.floor(F.col("start") / slack)
    near = shifted.select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    near = near.groupBy(*ROW, "item", "stretch").agg(
        # Two terms of one text: the least and the greatest offset tell whether they are different ones.
        (F.min("offset") < F.max("offset")).alias("several"), F.first("needed").alias("needed"),
        F.min(F.col("start") + F.col("offset")).alias("first"), F.max(F.col("start") + F.col("offset")).alias("last"),
    )
    near = near.where("several or needed = 1").groupBy(*ROW, "item").agg(F.min(F.struct("first", "last")).alias("at"))
    near = near.join(phrases.select(*ROW, "item").distinct(), [*ROW, "item"], "left_anti").join(names, "item")
    near = near.select(*ROW, "item_id", F.lit("proximity").alias("match"), "at.first", "at.last")
    return phrases.drop("item").unionByName(near)


def _contamination(documents: DataFrame, benchmark: DataFrame, window: int, doc_id: str, text: str) -> DataFrame:
    """``_hits``, ``_items`` and ``_near`` of every document that has a match."""
    run = RunFolder(documents.sparkSession, "passages")
    find_passages(documents, benchmark, window, doc_id=doc_id, text=text).write.parquet(run.path("passages"))
    passages = documents.sparkSession.read.parquet(run.path("passages"))
    phrase = F.col("match") == "phrase"
    # An overlap counts once, so positions are made distinct before counting.
    words = passages.where(phrase).select(*ROW, F.explode(F.sequence("first", "last")).alias("position")).distinct()
    hits = words.groupBy(*ROW).agg(F.count("*").alias("_hits"))
    names = passages.groupBy(*ROW).agg(
        F.array_sort(F.collect_set(F.when(phrase, F.col("item_id").cast("string")))).alias("_items"),
        F.count_distinct(F.when(~phrase, F.col("item_id"))).alias("_near"),
    )
    return names.join(hits, [*ROW], "left")


def _joined(keyed: DataFrame, found: DataFrame) -> DataFrame:
    added = {
        "n_hit": F.coalesce("_hits", F.lit(0)),
        "items": F.coalesce("_items", F.array().cast("array<string>")),
        "n_near": F.coalesce("_near", F.lit(0)),
    }
    return keyed.join(found, [*ROW], "left").withColumns(added).drop(*ROW, "_hits", "_items", "_near")


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_hit`` (words inside test passages), ``items`` (their ids as sorted text) and ``n_near`` to each document.

    ``n_near`` counts items that the document holds only nearly.  Columns of
    these names, ``_row`` and ``_other`` are replaced.
    """
    return _joined(_keyed(documents, doc_id, text), _contamination(documents, benchmark, window, doc_id, text))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words, words inside benchmark passages and matching items of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = _contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), WINDOW, "doc_id", "text")
    n_words = F.coalesce(F.regexp_count("text", F.lit("[0-9A-Za-z\\x{80}-\\x{10FFFF}]+")), F.lit(0)).cast("long")
    # Counted first, so that no text is carried through the join.
    counted = _keyed(docs, "doc_id", "text").select("doc_id", *ROW, n_words.alias("n_words"))
    return _joined(counted, found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
