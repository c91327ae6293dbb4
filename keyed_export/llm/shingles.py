"""Vectorised word hashing over Arrow string columns.

A whole Arrow batch is treated as one byte array: word boundaries come from
a byte lookup table and word hashes from one running sum, so no text is
handled in a Python loop.  Hashes are the same on every machine and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is true at the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = byte_table(b" \t\n\v\f\r")
_NEWLINE = byte_table(b"\n")

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
#: Bytes hashed together; bounds the working memory, whatever the batch holds.
SLAB_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = values + _STEP
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, SLAB_BYTES + 1)
_BACKWARD = _powers(pow(_BASE, -1, 1 << 64), SLAB_BYTES + 1)


@dataclass
class Words:
    """Words or lines of several texts in order.

    ``clauses`` counts the clause-ending bytes of the text before each word, where asked for.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    clauses: np.ndarray


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows of some ``size`` bytes, to bound the memory that hashing takes."""
    _, offsets = _bytes_of(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield column.slice(first, last - first)
        first = last


def batch_slices(batch: pa.RecordBatch, text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch as ``slices`` cuts its column ``text``."""
    at = 0
    for part in slices(batch.column(text), size):
        yield batch.slice(at, len(part))
        at += len(part)


def _hash_slab(raw: np.ndarray, separators: np.ndarray, lines: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, or stripped line, in at most SLAB_BYTES bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if lines and len(starts):
        # A line reaches from its first word's start to its last word's end.
        changes = np.diff(np.cumsum(_NEWLINE[raw], dtype=np.int64)[starts]) > 0
        starts, ends = starts[np.r_[True, changes]], ends[np.r_[changes, True]]
    with np.errstate(over="ignore"):
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _FORWARD[: len(raw)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _BACKWARD[starts]
    return starts, ends, mix(hashes)


def _hash_long_text(raw: np.ndarray, separators: np.ndarray, lines: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words or lines of a text that may be larger than a slab.

    The text is cut at separators (line ends).  A word or line that fills a
    slab is hashed piece by piece from its first byte that is no separator.
    """
    none = np.zeros(0, np.int64)
    parts, at, cut_at = [(none, none, np.zeros(0, np.uint64))], 0, _NEWLINE if lines else separators
    while at < len(raw):
        end = min(at + SLAB_BYTES, len(raw))
        cuts = np.flatnonzero(cut_at[raw[at:end]])
        if end == len(raw) or len(cuts):
            end = end if end == len(raw) else at + int(cuts[-1]) + 1
            starts, ends, hashes = _hash_slab(raw[at:end], separators, lines)
            parts.append((starts + at, ends + at, hashes))
        else:
            rest = np.flatnonzero(cut_at[raw[end:]])
            end = end + int(rest[0]) if len(rest) else len(raw)
            body = np.flatnonzero(~separators[raw[at:end]])
            if len(body):
                first, last, value = at + int(body[0]), at + int(body[-1]) + 1, np.zeros(1, np.uint64)
                with np.errstate(over="ignore"):
                    for k in range(first, last, SLAB_BYTES):
                        piece = _BYTE_VALUES[raw[k : min(k + SLAB_BYTES, last)]]
                        value = mix(value ^ (piece * _FORWARD[: len(piece)]).sum(dtype=np.uint64))
                parts.append((np.array([first]), np.array([last]), value))
        at = end
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def words_of(
    column: pa.Array, separators: np.ndarray = SPACE, clause_ends: np.ndarray | None = None, lines: bool = False
) -> Words:
    """Words of every text: runs of bytes outside ``separators``, with A-Z lower-cased.

    The default words are ``[^\\x20\\x09-\\x0D]+``.  Words never cross texts.
    With ``lines`` each item is a whole line, stripped of white space at both
    ends; lines of white space alone are left out.  Lengths are in bytes, for
    lines in code points.
    """
    raw, offsets = _bytes_of(column)
    none = np.zeros(0, np.int64)
    found, first = [(np.zeros(0, np.uint64), none, none, none)], 0
    while first < len(column):
        # As many whole texts as fit in half a slab, each followed by one line end.
        last = int(np.searchsorted(offsets, offsets[first] + SLAB_BYTES // 2, side="right")) - 1
        last = min(max(last, first + 1), len(column), first + SLAB_BYTES // 4)
        part = raw[offsets[first] : offsets[last]]
        before = np.zeros(1, np.int64)
        if last == first + 1:
            starts, ends, hashes = _hash_long_text(part, separators, lines)
            owners = np.zeros(len(starts), np.int64)
        else:
            sizes = np.diff(offsets[first : last + 1])
            stops = np.cumsum(sizes + 1) - 1
            body = np.ones(len(part) + len(sizes), dtype=bool)
            body[stops] = False
            spaced = np.full(len(body), 0x0A, dtype=np.uint8)
            spaced[body] = part
            part = spaced
            starts, ends, hashes = _hash_slab(part, separators, lines)
            owners = np.searchsorted(stops, starts)
            before = np.r_[0, stops[:-1]]
        lengths, clauses = ends - starts, none
        if lines:
            chars = np.r_[0, np.cumsum((part & 0xC0) != 0x80)]
            lengths = chars[ends] - chars[starts]
        if clause_ends is not None and len(starts):
            passed = np.cumsum(clause_ends[part], dtype=np.int64)
            base = passed[before]
            base[0] = 0
            clauses = passed[starts] - base[owners]
        found.append((hashes, lengths, first + owners, clauses))
        first = last
    return Words(*(np.concatenate(parts) for parts in zip(*found, strict=True)))


def lines_of(column: pa.Array) -> Words:
    """Stripped lines that hold a character; ``clauses`` is each one's line number, from 0."""
    return words_of(column, SPACE, _NEWLINE, lines=True)


def combine(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words inside one text.

    Returns the hashes, the summed byte lengths and the text numbers.
    """
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = words.texts[:count] == words.texts[size - 1 :]
    total = np.zeros(count, dtype=np.uint64)
    length = np.zeros(count, dtype=np.int64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * np.uint64(0xD1342543DE82EF95) + words.hashes[k : k + count]
            length += words.lengths[k : k + count]
    return mix(total[inside]), length[inside], words.texts[:count][inside]
