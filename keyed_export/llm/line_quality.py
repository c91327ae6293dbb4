"""Quality rules that clean a document line by line before judging it.

Lines that look like navigation, boilerplate, symbol noise or shouting are
removed; a document that loses too much of its text is rejected as a whole.
Everything runs as built-in expressions on the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.expressions import let

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Least share of a document's word characters that its clean lines must hold.
MIN_KEPT_SHARE = 0.5

_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
_SYMBOLS = "[#*$%&|<>]"
_MENU = (
    "home|menu|login|sign up|next|previous|share|search|startseite|anmelden|weiter|zurück|suche|accueil|connexion|suivant|"
    "précédent|recherche|inicio|iniciar sesión|siguiente|anterior|buscar"
)
#: The same word this often in a row is noise.
REPEATED_IN_ROW = 5
#: Phrases of page furniture rather than prose, in English, German, French and Spanish.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "terms of use",
    "subscribe to our newsletter",
    "log in to continue",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "cookies akzeptieren",
    "datenschutzerklärung",
    "newsletter abonnieren",
    "tous droits réservés",
    "accepter les cookies",
    "politique de confidentialité",
    "mentions légales",
    "todos los derechos reservados",
    "aceptar cookies",
    "política de privacidad",
    "aviso legal",
)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more, first occurrences included."""

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")),
            lambda sofar, at: F.struct(
                (sofar["words"] + F.least(F.lit(window), at - sofar["last"])).alias("words"), at.alias("last")
            ),
            lambda sofar: sofar["words"],
        )

    def places(runs: Column) -> Column:
        ranked = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return let(
            ranked,
            lambda r: F.array_sort(
                F.transform(
                    F.filter(r, lambda x, k: (F.get(r, k - 1)["run"] == x["run"]) | (F.get(r, k + 1)["run"] == x["run"])),
                    lambda x: x["at"],
                )
            ),
        )

    def count(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda at: F.xxhash64(F.slice(hashes, at, window))
        )
        return let(
            runs,
            lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(places(r))),
        )

    return F.when(F.size(words) < window, F.lit(0)).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count))


def clean_line(line: Column) -> Column:
    """Whether a line passes the rules; a line without words does."""
    chars = F.length(line)
    symbols = F.regexp_count(line, F.lit(_SYMBOLS))
    shouts = F.regexp_count(line, F.lit("!"))
    menu = (chars < 40) & F.lower(line).rlike(f"^\\W*({_MENU})\\W*$")
    return ~(
        (symbols * 20 > chars)
        | ((shouts > 3) & (shouts * 20 > chars))
        | menu
        | ((chars < 300) & F.lower(line).rlike("|".join(BOILERPLATE)))
        # A fixed number of repeats: an open one would nest a call for every word of the line.
        | line.rlike(f"(?:^|\\s)(\\S+)(?:\\s+\\1){{{REPEATED_IN_ROW - 1}}}(?:\\s|$)")
    )


def with_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text`` and the counts and decisions of the rules.

    ``base_failed`` marks documents that are too short or repeat themselves;
    ``kept`` is false for them and for those whose clean lines hold less than
    ``MIN_KEPT_SHARE`` of the word characters.  A null text has no words.
    Columns that are called like an added one (or ``_words``) are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaces = F.regexp_count(body, F.lit("[ \\t\\n\\x0B\\f\\r]"))
    lines = F.split(body, "\n")
    filled = F.filter(lines, lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    clean = F.array_join(F.filter(lines, clean_line), "\n")
    judged = df.withColumns(
        {
            "_words": let(_words(body), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))),
            "word_chars": (F.length(body) - spaces).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(_SYMBOLS)).cast("long"),
            "n_dup_lines": let(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long"),
            "clean_text": clean,
        }
    ).withColumns({"n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.repeated").cast("long")})
    clean_chars = F.length("clean_text") - F.regexp_count("clean_text", F.lit("[ \\t\\n\\x0B\\f\\r]"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (clean_chars >= MIN_KEPT_SHARE * F.col("word_chars")))
        .drop("_words")
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return with_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
