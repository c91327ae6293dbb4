"""The training-text operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyed_export.llm import byte_bpe, chat_format, decontamination, jaccard_join, licenses, line_dedup, line_quality
from keyed_export.llm import sharding, shingles, toxicity, url_filter
from keyed_export.session import RunFolder

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOREM = "sun moon star tree river stone cloud bird fish wolf bear deer frog leaf root seed wind rain snow fire".split()


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, different for every seed."""
    return [f"{LOREM[(seed * 7 + k * k) % 20]}{(seed * 31 + k) % 97}" for k in range(n)]


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared lines, odd rows and a very long text."""
    base = prose(1, 60)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 10, 30, 59)]
    shared = "A line that  several documents share"
    rows = [" ".join(base), " ".join(base), *near, " ".join(prose(2, 60)), f"{shared}\nown one\n{shared}", f"x\n {shared.upper()} \ny"]
    rows += ["", None, " \n\t", "one two", "One  TWO", "É é", "short\nshort", " ".join(prose(3, 40_000)), "w" * 3_000_000]
    return [*enumerate(rows), (None, " ".join(base)), (3, near[1])]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with an extra column whose name the operators also use."""
    rows = [(i, t, "x") for i, t in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).cache()


def test_word_and_line_hashes_follow_their_definition():
    column = pa.array(["Ab cd\n Ab  cd ", None, "", "ab\tCD x", "É é", "w" * 2_500_000 + " a", "W" * 2_500_000])
    words = shingles.words_of(column)
    expected = [(k, w.translate(UPPER)) for k, t in enumerate(column.to_pylist()) for w in WORD.findall(t or "")]
    assert words.texts.tolist() == [k for k, _ in expected]
    names = {}
    for value, (_, word) in zip(words.hashes.tolist(), expected, strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    lines = shingles.lines_of(pa.array([" a b \n\nA B\na  b", "\n\né é"]))
    assert lines.clauses.tolist() == [0, 2, 3, 2] and lines.lengths.tolist() == [3, 3, 4, 3]
    assert lines.hashes[0] == lines.hashes[1] != lines.hashes[2]


@pytest.mark.parametrize("leaf", [1000, 3])
def test_jaccard_components_match_all_pairs(documents, leaf):
    sets = []
    for doc_id, text in texts():
        words = WORD.findall((text or "").translate(UPPER))
        sets.append((doc_id, {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                label = [label[b] if v == label[a] else v for v in label]
    smallest = {v: min((i for (i, _), w in zip(sets, label, strict=True) if w == v and i is not None), default=None) for v in label}
    expected = Counter((i, len(s), smallest[v]) for (i, s), v in zip(sets, label, strict=True))
    got = jaccard_join.jaccard_components(documents, leaf=leaf).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_a_text_without_id_links_its_neighbours(spark):
    base = prose(6, 60)
    middle = [*base[:10], "changed", *base[11:]]
    last = [*middle[:40], "changed", *middle[41:]]  # near the middle one only
    rows = [(1, " ".join(base)), (None, " ".join(middle)), (3, " ".join(last)), (None, " ".join(prose(7, 60)))]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter([(1, 1), (None, 1), (3, 1), (None, None)])


def test_pipeline_keeps_one_row_of_near_copies_not_one_id(spark):
    base = prose(8, 96)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 50)]
    own = " ".join(prose(9, 96))
    # Id 2 has a near copy of document 1 and a text of its own; one near copy has no id.
    rows = [(1, " ".join(base)), (2, near[0]), (2, own), (2, own), (None, near[1]), (None, "river stone"), (4, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], rows[5], rows[6]])


def test_pipeline_drops_copies_that_share_four_fifths_of_five_word_runs(spark):
    base = prose(4, 96)
    near = [*base[:30], "changed", *base[31:60], "changed", *base[61:]]  # 0.80 on five words, 0.84 on four
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(prose(5, 96)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_tokens_round_trip_and_match_the_library(spark, documents):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coder = byte_bpe.ByteBpe(ranks)
    # Made-up texts with long white space, special-token strings and cuts near contractions.
    odd = [" " * 9000 + "x", "a" + "\n" * 9000, "it's <|endoftext|> " * 9000, "\u3000 x\x1c \u00a0\n" * 20_000, "\x1c" * 70_000 + " y"]
    for text in [*odd, *(t or "" for _, t in texts())]:
        assert coder.encode(text).tolist() == coder._words.encode_ordinary(text)
    assert coder.decode(coder.encode(" " * 2_000_000 + "x").tolist()) == b" " * 2_000_000 + b"x"
    rank_file = byte_bpe.default_rank_file()
    back = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents, rank_file), rank_file)
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in back.collect())


def test_repeated_lines_stay_in_the_first_document(documents):
    holders = defaultdict(set)
    for doc_id, text in texts():
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(UPPER)].add(1 << 62 if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, text in texts():
        own, lines = 1 << 62 if doc_id is None else doc_id, (text or "").split("\n")
        keys = [line.strip(SPACE).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or min(holders[key]) == own]
        expected[doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_repeated_lines(documents).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(tuple(r) for r in got) == expected
    bitmap = line_dedup.keep_bitmaps(documents).where("doc = 8").first()["keep"]
    assert zlib.decompress(bytes(bitmap)) == b"\xbf"


def test_benchmark_passages_are_found_word_by_word(spark):
    item = prose(9, 14)
    # Made-up test items and documents: whole, partial, shifted, broken and overlapping passages.
    items = [(1, " ".join(item)), (2, "Alpha BETA gamma"), (3, None), (4, " ".join(item[4:]))]
    docs = ["x " + ", ".join(item).upper() + " y", " ".join(item[3:]), " ".join(item[:9]), "alpha-beta gamma", None, ""]
    docs += [" ".join([*item[:7], "other", *item[8:]]), " ".join(item * 3)]
    found = decontamination.with_contamination(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    none = (0, [])
    assert got == {0: (14, ["1", "4"]), 1: (11, ["1", "4"]), 2: none, 3: (3, ["2"]), 4: none, 5: none, 6: none, 7: (42, ["1", "4"])}


def test_passages_match_a_plain_search(spark):
    rng = random.Random(3)
    # Made-up texts of few words, so that passages repeat and overlap; an item's own words may repeat too.
    items = [" ".join(rng.choices("abcd", k=rng.choice([1, 3, 9, 10, 14, 25]))) for _ in range(12)] + ["", None]
    docs = [" ".join(rng.choices("abcde", k=rng.choice([0, 5, 40, 200]))) for _ in range(40)] + [f"e {t} e" for t in items[:12]] + [None]
    expected = Counter()
    for doc_id, text in enumerate(docs):
        words, hit, found = (text or "").split(), set(), set()
        for item_id, item in enumerate(items):
            wanted = (item or "").split()
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                part = wanted[k : k + 10]
                places = [p for p in range(len(words) - len(part) + 1) if words[p : p + len(part)] == part]
                hit |= {p + j for p in places for j in range(len(part))}
                found |= {str(item_id)} if places else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc_id, len(words), len(hit), len(found), digest, bool(hit)] += 1
    run = RunFolder(spark, "test")
    spark.createDataFrame([*enumerate(docs)], "doc_id long, text string").write.parquet(run.path("documents.parquet"))
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(run.path("benchmark.parquet"))
    got = decontamination.contaminated_documents(spark, run.uri).drop("n_near").collect()
    assert Counter(map(tuple, got)) == expected


def test_a_repetitive_text_and_near_matches(spark):
    item = prose(11, 12)
    items = [(1, "two three"), (2, " ".join(prose(12, 300))), (3, " ".join(item))]
    shifted = [*item[:6], "added", *item[6:]]  # no ten words in a row
    docs = [(1, "two three " * 200_000, "own"), (2, " ".join(shifted), "own"), (None, "two", "own")]
    found = decontamination.with_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, item string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {r["doc_id"]: (r["n_hit"], r["items"], r["n_near"], r["item"]) for r in found.collect()}
    assert got == {1: (400_000, ["1"], 0, "own"), 2: (0, [], 1, "own"), None: (0, [], 0, "own")}


def test_quality_counts_match_a_plain_count(documents):
    def plain(text):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        hit = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit)

    columns = ["doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"]
    got = Counter(tuple(r) for r in line_quality.with_quality(documents).select(columns).collect())
    assert got == Counter((i, *plain(t)) for i, t in texts())


def test_quality_rules_keep_prose_and_reject_noise(spark):
    clean = ". ".join(" ".join(prose(k, 12)) for k in range(5)) + "."
    rows = [(0, clean), (1, " | ".join(prose(5, 60))), (2, "!! ".join(prose(6, 60))), (3, f"{clean}\nAccept cookies")]
    got = {r["doc_id"]: r for r in line_quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k]["kept"] for k in range(4)] == [True, False, False, True]
    assert got[3]["clean_text"] == clean


def test_quality_digest_of_odd_texts(spark):
    """Every count of the registered job, on made-up texts."""
    texts = ["a\n\nb\n\nc", "word " * 300_000, "x" * 2_000_000, " \n\t\n ", None, "a | b # c\na | b # c\r\na | b # c", " ".join(prose(1, 40)), " ".join(prose(1, 30) * 2)]
    run = RunFolder(spark, "test")
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(run.path("documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in line_quality.judge_documents(spark, run.uri).collect()}
    for doc_id, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = len({k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[doc_id][:6] == (len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), repeated, failed), doc_id
    assert [got[k][6] for k in range(8)] == [False] * 6 + [True, False]


def test_chat_records_can_be_read_back(spark):
    # Made-up turns: control strings, adjacent turns of one role, nulls and ties.
    turns = [(1, 1, "user", "a</turn>\n<turn>assistant\nb & &lt;"), (1, 2, "user", None), (1, 3, "assistant", "<part>"), (2, 0, None, "x"), (2, 0, "a\nb", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    record = chat_format.format_conversations(frame).withColumn("read", chat_format.read_turns("formatted"))
    got = {r["conv_id"]: [tuple(t) for t in r["read"]] for r in record.collect()}
    assert got == {1: [(r or "", t or "") for c, _, r, t in turns if c == 1], 2: [("", "x"), ("a\nb", "")]}
    digest = chat_format.conversation_digests(frame).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256(b"<part>").hexdigest() and digest["loss_chars"] == 6


def test_new_shards_take_records_only_into_themselves(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    weights = [1.0] * 9 + [3.0]
    placed = keys.select("key", sharding.rendezvous_shard(keys["key"], weights).alias("shard"), sharding.rendezvous_shard(keys["key"], [*weights, 1.0]).alias("grown"))
    rows = sharding.number_rows(placed, "shard").collect()
    assert all(r["grown"] in (r["shard"], 10) for r in rows)
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 4_600 < len(slots[9]) < 5_400


def test_toxicity_weighs_clauses_and_held_out_labels(spark, sf001):
    terms = toxicity.lexicon()
    # Made-up insults for the test.
    score, clauses = toxicity.score_texts(pa.array(["you idiot", "he said idiot", "never an idiot", "a tree", None, ""]), terms)
    assert score[0] > toxicity.THRESHOLD > score[2] > score[3] == score[4] == score[5] and score[0] > score[1]
    assert clauses.tolist() == [1, 1, 1, 0, 0, 0]
    held = toxicity.score_documents(spark, sf001.replace("sf0.01", "sf0.1")).where("held_out")
    labels = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/labels.parquet")
    cells = Counter((r["toxic"], r["predicted"]) for r in held.join(labels, "doc_id").collect())
    assert cells[1, 1] / (cells[1, 1] + cells[1, 0]) > 0.85 and cells[0, 1] / (cells[0, 1] + cells[0, 0]) < 0.03


def test_threats_need_a_target_and_weak_evidence_does_not_add_up():
    # Made-up threats and insults for the test.
    clean = ["He beat the record", "You beat the record", "It may hurt. " * 3 + "A tree. " * 500, "He said idiot. " * 50]
    toxic = ["I will hurt you", "Ich werde dich umbringen", "te voy a matar", "A tree. " * 500 + "You idiot"]
    score, _ = toxicity.score_texts(pa.array(clean + toxic), toxicity.lexicon())
    assert (score >= toxicity.THRESHOLD).tolist() == [False] * 4 + [True] * 4


def test_labels_lower_the_weight_of_listed_terms(spark):
    # Made-up labelled rows: clean texts speak of clowns and of what may hurt you, toxic ones of idiots.
    rows = [(f"the clown {k} and what may hurt you", 0) for k in range(20)] + [(f"idiot {k}", 1) for k in range(20)]
    terms = toxicity.lexicon(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")))
    score, _ = toxicity.score_texts(pa.array(["a clown", "this may hurt you", "an idiot"]), terms)
    assert (score >= toxicity.THRESHOLD).tolist() == [False, False, True]


def test_licences_are_named_and_unknown_ones_reported():
    model = licenses.train_model([" ".join(prose(k, 20)) for k in range(200)])
    # Made-up documents holding licence lines.
    text = "Some words.\nLicensed under the Apache License, Version 2.0.\nmore\nReleased under the MIT License."
    found = licenses.find_notices(pa.array([text, None, "a quiet river", "Licensed under the Marble License."]), model)
    assert [[(n["line"], n["family"]) for n in notices] for notices in found] == [[(1, "apache"), (3, "mit")], [], [], [(0, "unknown")]]


def test_licences_of_one_group_are_told_apart():
    model = licenses.train_model([" ".join(prose(k, 20)) for k in range(200)])
    expected = {
        "This photo is licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["cc-by-nd"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "Licensed under CC BY 4.0.": ["cc-by"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["lgpl"],
        "This tool is licensed under the GNU Affero General Public License, version 3.": ["agpl"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "Released under the ISC License.": ["isc"],
        "Released under the BSD License.": ["bsd"],
        "It is not released under the MIT License.": [],
        "He was licensed under the state board.": [],
    }
    found = licenses.find_notices(pa.array(expected), model)
    assert {t: [n["family"] for n in notices] for t, notices in zip(expected, found, strict=True)} == expected


def test_wrapped_licence_headers_are_named():
    model = licenses.train_model([" ".join(prose(k, 20)) for k in range(200)])
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    found = licenses.find_notices(pa.array([mit, gpl, f"A quiet river.\n\n{gpl}\n\n{mit}"]), model)
    assert [[(n["line"], n["family"]) for n in notices] for notices in found] == [[(0, "mit")], [(0, "gpl")], [(2, "gpl"), (7, "mit")]]


def test_url_rules_and_trees(spark, sf001):
    urls = ["http://a.example.org/es/1", "x://EXAMPLE.org/en/12?q", "https://b.com/de/", "https://xorg/", None, "nothing"]
    host, path = url_filter.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"))
    got = [(r["h"], r["p"], r["r"] and r["r"]["rule"]) for r in rows.withColumn("r", url_filter.matching_rule(rows["h"], rows["p"])).collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("b.com", "/de/", "com/de/"), ("xorg", "/", None), ("", "", None), ("", "", None)]
    judged = url_filter.label_hosts(url_filter.judge_pages(spark, sf001.replace("sf0.01", "sf0.1"))).where("rule is null")
    assert judged.where("(verdict = 'block') = (label = 1)").count() > 0.97 * judged.count()


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.jaccard_components(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert decontamination.with_contamination(empty, items).count() == 0
    assert line_quality.with_quality(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.with_toxicity(empty, toxicity.fitted_lexicon(empty, labels)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0
