"""Toxicity scores from a weighted finite-state grammar over clauses.

Three small transducers read the words of a clause: one follows who is
spoken to, one follows negation and one follows reported speech.  Composed,
they weigh every insult or threat by the clause that it stands in, so
"you idiot" counts for more, and "he said: idiot" or "not an idiot" for
less, than the word alone.  A threat counts only where it is aimed at the
person spoken to: "I will hurt you", but not "he beat the record".  The
weights of single terms are learned from labelled documents; a short list of
common terms serves where labels lack.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyed_export.llm.shingles import Words, batch_slices, byte_table, combine, slices, words_of
from keyed_export.llm.workers import prepare_workers

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Common terms in English, German, French and Spanish.
INSULT_TERMS = (
    "idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile dumbass "
    "vollidiot dummkopf abschaum versager imbécile crétin connard ordure estúpido imbécil basura idiota"
).split()
#: Insults that are also plain words; they need somebody who is addressed.
AMBIGUOUS_TERMS = "loser trash clown ordure basura".split()
THREAT_TERMS = "kill hurt destroy beat strangle töten umbringen verprügeln tuer frapper matar golpear".split()
#: Forms that a threat is aimed at when they follow it closely, and those that may also stand before it.
AIMED_AFTER = "you u your toi ton ta tes usted ustedes dein deine deinen deiner".split()
AIMED_AROUND = "dich euch te vous".split()
TARGET_TERMS = "you your you're u du ihr dich euch tu toi vous tú usted ustedes vosotros".split()
NEGATION_TERMS = "not never isn't aren't don't kein keine niemals jamais nunca tampoco".split()
REPORT_TERMS = "said says told wrote quoted claimed called sagte schrieb dit écrit disait dijo escribió".split()

#: Log odds given to a listed term that the labels say nothing about.
LISTED_WEIGHT, AMBIGUOUS_WEIGHT = 4.0, 2.8
#: Labelled documents with a listed term from which on the labels alone decide its weight.
LEAST_SEEN = 5
#: The strongest term of a text counts in full, each further one a FADE-th of the one before.
#: However long a text is, listed terms that are only reported or negated do not add up to a toxic one.
FADE = 10.0
#: Log odds of a toxic document before any evidence.
PRIOR = -2.5
#: Labelled documents that term weights are learned from, at most, on average.
FIT_DOCUMENTS = 20_000
#: A learned term's least log odds and, of the toxic documents, the least share that has it.
#: The share also bounds how many terms there can be.
LEAST_ODDS, LEAST_SHARE = 3.5, 0.01
THRESHOLD = 0.7

#: Words are runs of letters, apostrophes and non-ASCII characters.
_SEPARATORS = byte_table(bytes(b for b in range(128) if not (chr(b).isalpha() or b == 0x27)))
_CLAUSE_ENDS = byte_table(b".!?;\n")


@dataclass(frozen=True)
class Transducer:
    """States 0 to ``states - 1``; each arc leads to a state and multiplies a term's weight.

    A symbol without an arc keeps the state, at weight 1.
    """

    states: int
    arcs: dict[tuple[int, int], tuple[int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.arcs.get((state, symbol), (state, 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """Both machines reading the same words; weights multiply."""
        arcs = {}
        for a, b, symbol in itertools.product(range(self.states), range(other.states), range(6)):
            (to_a, by_a), (to_b, by_b) = self.step(a, symbol), other.step(b, symbol)
            arcs[a * other.states + b, symbol] = (to_a * other.states + to_b, by_a * by_b)
        return Transducer(self.states * other.states, arcs)


#: State 1: somebody is addressed.  Threats that reach the grammar are aimed at somebody in either state.
_TARGETED = Transducer(2, {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.25), (0, THREAT): (0, 1.5), (1, THREAT): (1, 1.5)})
#: States 1 and 2: within two words after a negation.
_NEGATED = Transducer(
    3,
    {(s, NEGATION): (2, 1.0) for s in range(3)}
    | {(s, x): (s - 1, 1.0) for s in (1, 2) for x in (OTHER, TARGET, REPORT)}
    | {(s, x): (0, 0.5) for s in (1, 2) for x in (INSULT, THREAT)},
)
#: State 1: the rest of the clause reports what somebody said.
_REPORTED = Transducer(2, {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.6)})

GRAMMAR = _TARGETED.compose(_NEGATED).compose(_REPORTED)


@dataclass(frozen=True)
class Lexicon:
    """Word hashes in ascending order with the class and log odds of each."""

    hashes: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


def lexicon(learned: dict[int, float] | None = None) -> Lexicon:
    """The listed words; learned weights replace those of listed insults and threats, and add insults."""
    entries: dict[int, tuple[int, float]] = {}
    for kind, terms in (
        (REPORT, REPORT_TERMS),
        (NEGATION, NEGATION_TERMS),
        (TARGET, TARGET_TERMS),
        (THREAT, THREAT_TERMS),
        (INSULT, INSULT_TERMS),
    ):
        for key in words_of(pa.array(terms), _SEPARATORS).hashes.tolist():
            entries[key] = (kind, LISTED_WEIGHT if kind in (INSULT, THREAT) else 0.0)
    for key in words_of(pa.array(AMBIGUOUS_TERMS), _SEPARATORS).hashes.tolist():
        entries[key] = (INSULT, AMBIGUOUS_WEIGHT)
    for key, weight in (learned or {}).items():
        kind = entries.get(key, (INSULT,))[0]
        if kind in (INSULT, THREAT):
            entries[key] = (kind, weight)
    keys = sorted(entries)
    return Lexicon(
        np.array(keys, dtype=np.uint64),
        np.array([entries[k][0] for k in keys], dtype=np.int8),
        np.array([entries[k][1] for k in keys]),
    )


_AFTER, _AROUND = (
    np.sort(words_of(pa.array(terms), _SEPARATORS).hashes) for terms in (AIMED_AFTER + AIMED_AROUND, AIMED_AROUND)
)


def _unaimed(words: Words, threats: np.ndarray) -> np.ndarray:
    """Which of the threats, given by place, have nobody that they are aimed at in their clause.

    Somebody is if named within two words after the threat or, by a form that
    is always an object, within three before.
    """
    aimed = np.zeros(len(threats), dtype=bool)
    for step in (-3, -2, -1, 1, 2):
        at = np.clip(threats + step, 0, max(len(words.hashes) - 1, 0))
        near = (words.texts[at] == words.texts[threats]) & (words.clauses[at] == words.clauses[threats])
        aimed |= near & np.isin(words.hashes[at], _AFTER if step > 0 else _AROUND)
    return threats[~aimed]


def score_texts(texts: pa.Array, terms: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Score from 0 to 1 and number of matched clauses of every text."""
    parts = [_score_slice(part, terms) for part in slices(texts)] or [(np.zeros(0), np.zeros(0, np.int32))]
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _score_slice(texts: pa.Array, terms: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts, _SEPARATORS, _CLAUSE_ENDS)
    at = np.searchsorted(terms.hashes, words.hashes)
    at[at == len(terms.hashes)] = 0
    known = terms.hashes[at] == words.hashes
    classes = np.where(known, terms.classes[at], OTHER)
    classes[_unaimed(words, np.flatnonzero(classes == THREAT))] = OTHER
    weights: dict[int, list[float]] = {}
    clauses = np.zeros(len(texts), dtype=np.int32)
    done = -1
    for hit in np.flatnonzero((classes == INSULT) | (classes == THREAT)).tolist():
        if hit <= done:
            continue
        text, clause = words.texts[hit], words.clauses[hit]
        first, done = hit, hit
        while first and words.texts[first - 1] == text and words.clauses[first - 1] == clause:
            first -= 1
        while done + 1 < len(classes) and words.texts[done + 1] == text and words.clauses[done + 1] == clause:
            done += 1
        state, found = 0, weights.setdefault(int(text), [])
        for symbol, term in zip(classes[first : done + 1].tolist(), at[first : done + 1].tolist(), strict=True):
            state, factor = GRAMMAR.step(state, symbol)
            if symbol in (INSULT, THREAT):
                found.append(factor * terms.weights[term])
        clauses[text] += 1
    evidence = np.zeros(len(texts))
    for text, found in weights.items():
        evidence[text] = sum(w * FADE**-k for k, w in enumerate(sorted(found, reverse=True)))
    return 1 / (1 + np.exp(-np.minimum(PRIOR + evidence, 30.0))), clauses


def learn_terms(labelled: DataFrame, text: str = "text", label: str = "toxic") -> dict[int, float]:
    """Log odds of words that mark toxic documents, by word hash.

    Counts each word once per document, and threats only where they are aimed
    at somebody.  The cautious estimate takes one standard deviation from the
    toxic and adds one to the other count.  The result also holds the listed
    insults and threats that enough documents have: those that clean
    documents use as well get a low weight.
    """
    listed, threats = (words_of(pa.array(t), _SEPARATORS).hashes for t in (INSULT_TERMS + THREAT_TERMS, THREAT_TERMS))

    def count_words(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            words = words_of(batch.column("text"), _SEPARATORS, _CLAUSE_ENDS)
            counted = np.ones(len(words.hashes), dtype=bool)
            counted[_unaimed(words, np.flatnonzero(np.isin(words.hashes, threats)))] = False
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            pairs = np.unique(np.rec.fromarrays([words.hashes[counted], words.texts[counted]], names="word,text"))
            seen, place = np.unique(pairs["word"], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seen.view(np.int64)),
                    pa.array(np.bincount(place, toxic[pairs["text"]], len(seen)).astype(np.int64)),
                    pa.array(np.bincount(place, minlength=len(seen)).astype(np.int64)),
                ],
                ["word", "toxic", "documents"],
            )

    known = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")
    )
    totals = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    bad, good = totals["toxic"], totals["n"] - totals["toxic"]
    if not bad or not good:
        return {}
    counts = known.mapInArrow(count_words, "word long, toxic long, documents long").groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("bad"), F.sum(F.col("documents") - F.col("toxic")).alias("good"))
    odds = F.ln((F.col("bad") - F.sqrt("bad") + 0.25) / (bad + 1.0)) - F.ln(
        (F.col("good") + F.sqrt("good") + 0.5) / (good + 1.0)
    )
    plain = F.ln((F.col("bad") + 0.5) / (bad + 1.0)) - F.ln((F.col("good") + 0.5) / (good + 1.0))
    marking = (F.col("bad") >= max(3, math.ceil(LEAST_SHARE * bad))) & (odds >= LEAST_ODDS)
    known_term = F.col("word").isin(listed.view(np.int64).tolist()) & (F.col("bad") + F.col("good") >= LEAST_SEEN)
    # A listed term that does not mark toxic documents clearly never weighs more than one without labels.
    weight = F.when(marking, F.least(odds, F.lit(8.0))).otherwise(F.greatest(F.least(plain, F.lit(LISTED_WEIGHT)), F.lit(0.0)))
    found = (
        counts.where(marking | known_term)
        .select("word", weight.alias("weight"))
    )
    return {row["word"] % (1 << 64): row["weight"] for row in found.collect()}


def fitted_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn term weights from a bounded sample of the labelled documents.

    Rows whose ``crc32(doc_id) mod 3`` is 1 are held out and never learned
    from.  A document labelled twice counts as toxic if any label says so.
    """
    prepare_workers(documents.sparkSession)
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = min(1.0, FIT_DOCUMENTS / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample has some FIT_DOCUMENTS rows of two numbers, whatever the size of the tables.
    chosen = documents.join(F.broadcast(sample), "doc_id").select("doc_id", "text", F.col("_toxic").alias("toxic"))
    # Copies of one document are one piece of evidence, or its every rare word would look toxic.
    families = chosen.groupBy(_family(F.col("text"))).agg(F.min(F.struct("doc_id", "text", "toxic")).alias("one"))
    return lexicon(learn_terms(families.select("one.text", "one.toxic")))


@F.arrow_udf(LongType())
def _family(texts: pa.Array) -> pa.Array:
    """The least hash of a text's four-word runs, which near copies mostly share."""
    return pa.array(np.concatenate([_least_runs(part) for part in slices(texts)] or [np.zeros(0, np.int64)]))


def _least_runs(texts: pa.Array) -> np.ndarray:
    words = words_of(texts)
    least = np.full(len(texts), np.iinfo(np.uint64).max, dtype=np.uint64)
    # Texts too short for a run go by their least word.
    np.minimum.at(least, words.texts, words.hashes)
    hashes, _, owners = combine(words, 4)
    least[owners] = np.iinfo(np.uint64).max
    np.minimum.at(least, owners, hashes)
    return least.view(np.int64)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def with_toxicity(df: DataFrame, terms: Lexicon, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``: a struct of ``score`` (0 to 1) and ``clauses`` (matched clauses).

    A null or empty text gets the score of a document without any match.
    """
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(terms)

    @F.arrow_udf("score double, clauses int")
    def scored(texts: pa.Array) -> pa.Array:
        score, clauses = score_texts(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(score), pa.array(clauses)], ["score", "clauses"])

    return df.withColumn(name, scored(F.col(text)))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and decision of every document; term weights are learned from ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    terms = fitted_lexicon(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return with_toxicity(docs, terms).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.clauses").alias("n_clauses"),
    )
