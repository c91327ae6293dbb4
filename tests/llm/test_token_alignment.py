"""Aligned tokens against a plain comparison of every two tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from keyed_export.llm import token_alignment as alignment


def plain_alignment(a, a_ends, b, b_ends):
    """Groups as text, and every two tokens whose bytes overlap."""
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
        i, j = k, m
    links = Counter()
    for x, x0, x1 in zip(a, [0, *a_ends], a_ends, strict=False):
        links.update((x, y) for y, y0, y1 in zip(b, [0, *b_ends], b_ends, strict=False) if x0 < y1 and y0 < x1)
    return groups, links


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_BPE_FILE, alignment.PIECE_FILE)]


@pytest.fixture(scope="module")
def aligner(files):
    with open(files[1], "rb") as pieces:
        return alignment.Aligner(alignment.read_vocabulary(files[0]), pieces.read())


def test_first_tokens_are_those_of_the_vocabulary_file(files, aligner):
    tokenizer = tokenizers.Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    # Made-up texts with odd characters, white space and the string of a special token.
    for text in [" it's <|endoftext|> x", " été 漢字\u3000\n\n  12ab!! ", " \x00\xad\x7f" * 9]:
        assert next(aligner.encode([text], [0])).a.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fragments_join_to_the_same_whole_however_they_are_cut():
    rng = np.random.default_rng(5)
    for _ in range(200):
        size = int(rng.integers(2, 40))
        ends = [np.r_[np.flatnonzero(rng.random(size - 1) < 0.4) + 1, size] for _ in range(2)]
        ids = [rng.integers(0, 9, len(e)) for e in ends]
        tokens = alignment.Tokens(ids[0], ends[0], ids[1], ends[1])
        cuts = [0, *sorted(rng.choice(size + 1, 4).tolist()), size]
        parts = [alignment.fragment_of(tokens.between(x, y), k == 0) for k, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))]
        whole = alignment.join_fragments(parts)
        left = alignment.join_fragments([alignment.join_fragments(parts[:3]), alignment.join_fragments(parts[3:])])
        groups, links = plain_alignment(*(v.tolist() for v in (ids[0], ends[0], ids[1], ends[1])))
        for found in (whole, left):
            assert "".join(found.groups) == "".join(g + ";" for g in groups)
            assert Counter((v >> 32, v & 0xFFFFFFFF) for v in np.concatenate(found.links).tolist()) == links
            assert found.sizes.tolist() == [len(groups), len(ids[0]), len(ids[1])]


def test_parts_of_a_long_text_have_the_tokens_of_the_whole(aligner):
    text = "Some words,  a\n\n list: x  y   z.\t été 漢字 's don't  " * 400
    whole = next(aligner.encode([" " + text], [0]))
    parts = list(alignment.text_parts(text, 50))
    starts = np.r_[0, np.cumsum([len(p.encode()) for p in parts])].tolist()
    assert "".join(parts) == " " + text and len(parts) > 300
    joined = [np.concatenate(v) for v in zip(*aligner.encode(parts, starts[:-1]), strict=True)]
    assert all((x == y).all() for x, y in zip(whole, joined, strict=True))


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_aligned_documents_match_plain_pairs(spark, files, aligner, frequent):
    # Made-up documents: copies, odd characters, special-token strings, a changed text, nulls and long ones.
    texts = ["The cat sat on the mat.", "The cat sat on the mat.", "<|endoftext|> </s> naïve café 漢字", "a▁b c", "", None, " ", "\x00 x"]
    texts += ["two  spaces \n and lines\n" * 30, "nospaceatall" * 40, "ending in a space " * 25, "changed ▁ late " * 40]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, texts[0], 1, "x"), (0, texts[2], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, pairs string").repartition(3)
    expected, corpus = [], Counter()
    for doc_id, text, *_ in rows:
        tokens = next(aligner.encode([" " + text], [0])) if text else None
        groups, links = plain_alignment(*(v.tolist() for v in tokens)) if tokens else ([], Counter())
        corpus.update(links)
        expected.append((doc_id, *(len(v) if tokens else 0 for v in (tokens[0:1] + tokens[2:3] if tokens else ((), ()))), groups, links))
    best = defaultdict(int)
    for (_, b), n in corpus.items():
        best[b] = max(best[b], n)
    wanted = Counter(
        (doc_id, n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if corpus[p] == best[p[1]]),
         sum(n * corpus[p] for p, n in links.items()), ";".join(groups))
        for doc_id, n_a, n_b, groups, links in expected
    )
    run = alignment.RunFolder(spark, "test")
    alignment.align_texts(docs, *files, part_chars=50).write.parquet(run.path("aligned"))
    got = alignment.with_link_counts(spark.read.parquet(run.path("aligned")), frequent)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, got.select(columns).collect())) == wanted


def test_no_documents_give_no_rows(spark, files):
    run = alignment.RunFolder(spark, "test")
    alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *files).write.parquet(run.path("aligned"))
    assert alignment.with_link_counts(spark.read.parquet(run.path("aligned"))).count() == 0
