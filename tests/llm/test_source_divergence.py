"""Source comparison against a plain count over made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from keyed_export.llm.source_divergence import source_divergence, terms_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def plain_divergence(docs, least, top):
    """Every term of every pair, compared one by one."""
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        holders[lang or ""].update(set(terms))
        counts[lang or "", None].update(terms)
        counts[lang or "", source or ""].update(terms)
    rows = Counter()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]
        shares = {}
        for (of, source), found in counts.items():
            if of == lang:
                total = sum(found[t] for t in kept) + 5 * len(kept)
                shares[source] = {t: 1 + 10**9 * (found[t] + 5) // total for t in kept}
        sources = [s for s in shares if s is not None]
        for a in sources:
            pairs = [(-sum(abs(shares[a][t] - shares[b][t]) for t in kept), b.encode(), b) for b in sources if b != a]
            over = [(shares[None][t] - shares[a][t], t.encode(), t) for t in kept if counts[lang, a][t]]
            over = sorted(o for o in over if o[0] < 0)[:top]
            for part, found in (("pair", sorted(pairs)), ("term", over)):
                rows.update((lang, a, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1))
    return rows


@pytest.mark.parametrize("least", [1, 3, 100])
def test_divergence_matches_a_plain_count(spark, least):
    # Made-up documents: copies in one and in several sources, ties, odd characters, nulls and a long text.
    texts = ["The cat, the DOG", "a tree_a river", "É é ß K", "", None, "1 2 3", "cat　dog cat", "the " * 300_000]
    docs = [(texts[k % 8], ["en", "de", None][k % 3], ["a", "b", "", None, "ü"][k * k % 5]) for k in range(60)]
    docs += [("the same text", "en", "a")] * 50 + [("the same text", "en", "b")] * 7 + [(None, "xx", "alone"), ("", "yy", "a"), ("", "yy", "b")]
    rows = [(k, *doc, 1, "x") for k, doc in enumerate(docs)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least, 4)
    assert Counter(map(tuple, got.collect())) == plain_divergence(docs, least, 4)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_split_in_whole_terms():
    text = "Word,ß " * 900_000 + "x" * 5_000_000
    assert Counter(t for piece in terms_of(text) for t in piece) == Counter(t.encode() for t in TERM.findall(text.lower()))
