"""Licence notices found by a trained paragraph classifier.

A sparse word n-gram logistic regression names the licence family of each
paragraph, in windows of whole lines, as notices may be wrapped or stand among
other lines.  It is trained here, on variations of short standard notices and
on ordinary paragraphs of the documents.  A family is reported only when the
paragraph also resembles one of the family's notices; likely notices of no
known family are reported as ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.shingles import byte_table, combine, slices, words_of
from keyed_export.llm.workers import prepare_workers

#: Standard short notices by licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
UNKNOWN, NONE = "unknown", "none"
#: A notice that names its licence by one of these words is confirmed only by a text that has the word as well.
_NAMES = "apache mit gnu cc creative bsd mozilla isc".split()
#: What tells the licences of one group apart; a text must have exactly those that the notice has.
_TERMS = "lesser affero noncommercial noderivatives sharealike".split() + ["by nc", "by nd", "by sa", "nc nd", "nc sa"]
#: Without one of these a text is no notice of an unknown licence.
_LICENCE_WORDS = "license licence licenses licences lizenz licencia".split()
#: A text is no notice where one of the first stands up to three words before one of the second.
_DENIALS, _GRANTS = "not never no nicht kein pas".split(), "licensed released available distributed under".split()
#: Made-up licence names for training the class of unknown licences.
_OTHER_NAMES = "Foobar Acme Zenith Orchid Granite Harbor Lumen Quartz Willow Falcon".split()
#: Ordinary paragraphs taken for training, at most, and variations of each notice.
FIT_PARAGRAPHS, VARIATIONS = 2_000, 60
#: Share of a notice's word pairs that a paragraph must hold to confirm the family.
CONFIRM = 0.5
#: Classes that a text may be confirmed as, the most probable ones.
LIKELIEST = 4
#: Precision on held-out variations that the least accepted probability is chosen for.
PRECISION = 0.99
#: A window takes in further lines of its paragraph until it has as many words as the longest notice.
WINDOW_WORDS = max(len(notice.split()) for notices in NOTICES.values() for notice in notices)

_SEPARATORS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LINE_END = byte_table(b"\n")


@dataclass(frozen=True)
class Notice:
    """A standard notice: its class, word pairs, and the names and terms that a like text must have."""

    label: int
    pairs: np.ndarray
    names: np.ndarray
    terms: np.ndarray


@cache
def _sorted_hashes(phrases: tuple[str, ...]) -> np.ndarray:
    """Hashes of words or word pairs, in ascending order."""
    words = words_of(pa.array(phrases, pa.string()), _SEPARATORS)
    pairs, _, owners = combine(words, 2)
    single = ~np.isin(words.texts, owners)
    return np.sort(np.r_[words.hashes[single], pairs])


def _hashes(phrases: list[str]) -> np.ndarray:
    return _sorted_hashes(tuple(phrases))


@dataclass(frozen=True)
class LicenceModel:
    """Classes, feature hashes in ascending order, their weights, and the notices' word pairs."""

    classes: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    notices: tuple[Notice, ...]


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of every line, and the line of each.

    Lines are numbered ``text << 32 | line``.
    """
    words = words_of(texts, _SEPARATORS, _LINE_END)
    words.texts = (words.texts << 32) | words.clauses
    pairs, _, owners = combine(words, 2)
    return np.r_[words.hashes, pairs], np.r_[words.texts, owners]


def _probabilities(model_weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    logits = np.tile(bias, (n, 1))
    np.add.at(logits, rows, model_weights[features])
    logits -= logits.max(axis=1, keepdims=True)
    odds = np.exp(logits)
    return odds / odds.sum(axis=1, keepdims=True)


def train_model(ordinary: list[str], seed: int = 11) -> LicenceModel:
    """Fit the regression on varied notices and the given ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    classes = (*NOTICES, UNKNOWN, NONE)
    examples: list[tuple[str, int]] = []
    for label, family in enumerate(NOTICES):
        for notice in NOTICES[family]:
            words = notice.split()
            examples.append((notice, label))
            for _ in range(VARIATIONS):
                kept = [w for w in words if rng.random() > 0.1]
                examples.append((" ".join(kept if len(kept) > 2 else words), label))
    for name in _OTHER_NAMES:
        for form in ("Licensed under the {} License.", "Released under the {} Licence, version 2.", "Use is subject to the terms of the {} License."):
            examples += [(form.format(name), len(NOTICES))] * 4
    examples += [(p.replace("\n", " "), len(NOTICES) + 1) for p in ordinary]
    hashes, owners = _ngrams(pa.array([e[0] for e in examples]))
    rows, labels = owners >> 32, np.array([e[1] for e in examples])
    # Only n-grams of notices are features; other words say nothing about licences.
    features = np.unique(hashes[labels[rows] < len(classes) - 1])
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    known = features[at] == hashes
    rows, at = rows[known], at[known]
    train = rng.random(len(examples)) < 0.8
    target = np.eye(len(classes))[labels]
    weights, bias = np.zeros((len(features), len(classes))), np.zeros(len(classes))
    used = train[rows]
    for _ in range(150):
        error = (_probabilities(weights, bias, rows, at, len(examples)) - target) * train[:, None]
        gradient = np.zeros_like(weights)
        np.add.at(gradient, at[used], error[rows[used]])
        weights -= 0.5 * (gradient / 20 + 1e-4 * weights)
        bias -= 0.5 * error.sum(axis=0) / train.sum()
    held = _probabilities(weights, bias, rows, at, len(examples))[~train]
    best, right = held.max(axis=1), held.argmax(axis=1) == labels[~train]
    steps = [t for t in np.arange(0.5, 1, 0.05) if right[best >= t].mean() >= PRECISION]
    notices = []
    for label, family in enumerate(NOTICES):
        for notice in NOTICES[family]:
            words = words_of(pa.array([notice]), _SEPARATORS)
            pairs = np.unique(combine(words, 2)[0])
            names, terms = np.intersect1d(words.hashes, _hashes(_NAMES)), np.intersect1d(np.r_[words.hashes, pairs], _hashes(_TERMS))
            notices.append(Notice(label, pairs, names, terms))
    return LicenceModel(classes, features, weights, bias, float(steps[0]) if steps else 0.95, tuple(notices))


def find_notices(texts: pa.Array, model: LicenceModel) -> list[list[dict]]:
    """Licence notices of every text: ``line`` (from 0), ``family``, ``probability`` and ``confirmed``."""
    return [found for part in slices(texts, 1 << 20) for found in _find_in_slice(part, model)]


def _summed_weights(model: LicenceModel, hashes: np.ndarray) -> np.ndarray:
    """Running sums of the n-grams' weights, from 0; unknown n-grams weigh nothing."""
    at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
    sums = np.zeros((len(hashes) + 1, len(model.classes)))
    np.cumsum(model.weights[at] * (model.features[at] == hashes)[:, None], axis=0, out=sums[1:])
    return sums


def _denied(words: np.ndarray) -> bool:
    """Whether the words say that something is not licensed so."""
    denials, grants = (np.flatnonzero(np.isin(words, _hashes(w))) for w in (_DENIALS, _GRANTS))
    steps = grants[:, None] - denials[None, :]
    return bool(((steps > 0) & (steps <= 3)).any())


def _confirmed(words: np.ndarray, pairs: np.ndarray, labels: np.ndarray, model: LicenceModel) -> tuple[float, int]:
    """The greatest share of a notice's word pairs that the words hold, and its class, among the likeliest classes."""
    own, terms = np.unique(pairs), np.intersect1d(np.r_[words, pairs], _hashes(_TERMS))
    best = (0.0, -1)
    for notice in model.notices:
        if notice.label in labels and np.isin(notice.names, words).all() and np.array_equal(notice.terms, terms):
            best = max(best, (float(np.isin(notice.pairs, own).mean()), notice.label))
    return best


def _find_in_slice(texts: pa.Array, model: LicenceModel) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    words = words_of(texts, _SEPARATORS, _LINE_END)
    if not len(words.hashes):
        return found
    # Pairs cross line ends; the pair at a place is that of its word and the next.
    pairs = np.zeros(len(words.hashes), np.uint64)
    pairs[np.flatnonzero(words.texts[1:] == words.texts[:-1])] = combine(words, 2)[0]
    by_word, by_pair = _summed_weights(model, words.hashes), _summed_weights(model, pairs)
    lines, starts = np.unique((words.texts << 32) | words.clauses, return_index=True)
    ends = np.r_[starts[1:], len(words.hashes)]
    none, licence_words = model.classes.index(NONE), _hashes(_LICENCE_WORDS)
    windows: dict[int, list[tuple]] = {}
    first, size = np.arange(len(lines)), 1
    while len(first):
        a, b = starts[first], ends[first + size - 1]
        logits = model.bias + by_word[b] - by_word[a] + by_pair[b - 1] - by_pair[a]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        for k in np.flatnonzero(best != none).tolist():
            likely = 1 - odds[k, none]
            if likely < model.threshold or _denied(words.hashes[a[k] : b[k]]):
                continue
            alike, label = _confirmed(words.hashes[a[k] : b[k]], pairs[a[k] : b[k] - 1], np.argsort(-odds[k])[:LIKELIEST], model)
            sure = alike >= CONFIRM
            if sure or np.isin(words.hashes[a[k] : b[k]], licence_words).any():
                # Confirmed windows come first, those that hold most of a notice before others, then short ones.
                rank = (not sure, -alike if sure else 0.0, size, int(first[k]))
                family = model.classes[label] if sure else UNKNOWN
                windows.setdefault(int(lines[first[k]] >> 32), []).append((rank, family, round(float(likely), 9)))
        # Windows go on to the next line of their paragraph while they are shorter than a notice may be.
        first = first[(b - a < WINDOW_WORDS) & (first + size < len(lines))]
        first = first[lines[first + size] == lines[first + size - 1] + 1]
        size += 1
    for text, candidates in windows.items():
        taken: set[int] = set()
        rest: set[int] = set()
        for (unsure, _, size, start), family, probability in sorted(candidates):
            own = set(range(start, start + size))
            if own & taken or (unsure and own & rest):
                continue
            taken |= own
            if size > 1 and not unsure:
                rest |= _rest_of_sentence(texts[text].as_py(), lines, start + size - 1)
            line = int(lines[start] & 0xFFFFFFFF)
            found[text].append({"line": line, "family": family, "probability": probability, "confirmed": not unsure})
        found[text].sort(key=lambda notice: notice["line"])
    return found


def _rest_of_sentence(text: str, lines: np.ndarray, last: int) -> set[int]:
    """Lines after ``last`` that go on with the sentence of a wrapped notice."""
    written, rest = text.split("\n"), set()
    while last + 1 < len(lines) and lines[last + 1] == lines[last] + 1:
        if written[int(lines[last] & 0xFFFFFFFF)].rstrip().endswith((".", ":", "!", "?")):
            break
        last += 1
        rest.add(last)
    return rest


def with_licences(df: DataFrame, model: LicenceModel, text: str = "text", name: str = "notices") -> DataFrame:
    """Add the licence notices of each text; a null or empty text has none."""
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = [("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("confirmed", pa.bool_())]

    @F.arrow_udf("array<struct<line: int, family: string, probability: double, confirmed: boolean>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(find_notices(texts, shared.value), pa.list_(pa.struct(fields)))

    return df.withColumn(name, scan(F.col(text)))


def ordinary_paragraphs(docs: DataFrame, text: str = "text") -> list[str]:
    """Up to ``FIT_PARAGRAPHS`` first paragraphs that name no licence, the same ones on every run."""
    first = F.substring(F.split(F.col(text), "\n", 2)[0], 1, 2_000)
    plain = docs.select(first.alias("p")).where("p <> '' and not lower(p) rlike 'licen[sc]e|copyright|permission'")
    return [row["p"] for row in plain.orderBy(F.xxhash64("p"), "p").limit(FIT_PARAGRAPHS).collect()]


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families and notices of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scanned = with_licences(docs, train_model(ordinary_paragraphs(docs)))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return scanned.select(
        "doc_id", families.alias("families"), F.size("notices").alias("n_notices"), "notices"
    )
