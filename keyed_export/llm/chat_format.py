"""Chat records for training, formatted with DataFrame functions alone.

    <turn>user
    first text<part>second text</turn>
    <turn>assistant
    answer</turn>

Adjacent turns of one role share a ``<turn>`` block, their texts parted by
``<part>``.  In texts and roles ``&`` becomes ``&amp;`` and ``<`` becomes
``&lt;``, so no text can open or close a turn and every text can be read
back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_OPEN, _PART, _CLOSE = "<turn>", "<part>", "</turn>\n"


def escape(text: Column) -> Column:
    """Text without control strings; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&nl;"))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``formatted`` and its ``segments``.

    Joined, the segments' ``piece`` values are the formatted text; ``learn``
    marks the pieces under the loss mask: each assistant text, without the
    template around it.  Turns are ordered by number, equal numbers by role
    and text; null roles and texts are empty.
    """
    ordered = F.sort_array(
        F.collect_list(
            F.struct(F.col(turn).alias("turn"), _role(F.col(role)).alias("role"), escape(F.col(text)).alias("text"))
        )
    )
    grouped = turns.groupBy(conversation).agg(ordered.alias("_turns"))
    # Each turn beside the role before it.
    before = F.concat(F.array(F.lit(None).cast("string")), F.transform("_turns", lambda t: t["role"]))
    paired = F.slice(F.arrays_zip(F.col("_turns").alias("now"), before.alias("before")), F.lit(1), F.size("_turns"))

    def pieces(pair: Column) -> Column:
        now, last = pair["now"], pair["before"]
        opening = F.concat(F.lit(_OPEN), now["role"], F.lit("\n"))
        lead = F.when(last.isNull(), opening).when(last == now["role"], F.lit(_PART)).otherwise(F.concat(F.lit(_CLOSE), opening))
        return F.array(
            F.struct(lead.alias("piece"), F.lit(False).alias("learn")),
            F.struct(now["text"].alias("piece"), (now["role"] == LEARNED_ROLE).alias("learn")),
        )

    end = F.array(F.struct(F.lit(_CLOSE).alias("piece"), F.lit(False).alias("learn")))
    segments = grouped.select(conversation, F.concat(F.flatten(F.transform(paired, pieces)), end).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["piece"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, _CLOSE), lambda b: b != "")

    def texts(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(_OPEN) + 1)), "\n", 1)
        body = F.substr(block, F.length(role) + len(_OPEN) + 2)
        plain = unescape(F.replace(role, F.lit("&nl;"), F.lit("\n")))
        return F.transform(F.split(body, _PART), lambda t: F.struct(plain.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text, read back from its formatted record."""
    record = format_conversations(turns).withColumn("_read", read_turns(F.col("formatted")))
    lines = F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["piece"]))
    return record.withColumn("_learned", F.array_join(learned, "")).select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
