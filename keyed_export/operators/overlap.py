"""Groups that carry the same product codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_export.operators.grouping import DEPARTMENT, DIVISION, GROUP, VALUE
from keyed_export.operators.profiling import complete_rows


def overlapping_groups(rows: DataFrame) -> DataFrame:
    """Pairs of groups with codes in common.

    ``LocNbr_a, DeptNbr_a, LocNbr_b, DeptNbr_b`` (a the smaller group),
    ``n_shared`` (distinct codes in both) and ``overlap`` (their share of the
    group with fewer codes).  Rows with a null are left out.

    Codes that lie in the same set of groups are counted together before
    pairs are formed, so a pair is formed once per such set and not once per
    code; a set holds each group once, whatever the number of rows.
    """
    triples = complete_rows(rows).distinct()
    sets = triples.groupBy(VALUE).agg(F.sort_array(F.collect_list(F.struct(*GROUP))).alias("_groups"))
    patterns = sets.filter(F.size("_groups") > 1).groupBy("_groups").agg(F.count(F.lit(1)).alias("_codes"))
    firsts = patterns.select("_codes", "_groups", F.posexplode("_groups").alias("_at", "_a"))
    later = F.slice("_groups", F.col("_at") + 2, F.size("_groups"))
    pairs = firsts.select("_codes", "_a", F.explode(later).alias("_b")).groupBy("_a", "_b").agg(F.sum("_codes").alias("n_shared"))
    sizes = triples.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_size"))
    for side in ("a", "b"):
        own = sizes.select(F.struct(*GROUP).alias(f"_{side}"), F.col("_size").alias(f"_size_{side}"))
        pairs = pairs.join(own, f"_{side}")
    return pairs.select(
        *(F.col(f"_{side}.{column}").alias(f"{column}_{side}") for side in "ab" for column in (DIVISION, DEPARTMENT)),
        "n_shared",
        (F.col("n_shared") / F.least("_size_a", "_size_b")).alias("overlap"),
    )
