"""Word and shingle hashes of whole text columns, computed with numpy inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = r"[\x09-\x0D\x20]+"
BYTE_BASE = np.uint64(0x100000001B3)
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def small_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``most_bytes`` at most, so that working arrays stay small; a
    longer text is a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def lowered(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z lowered."""
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def word_hashes(texts: pa.Array, only_ascii: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words between white space, and where each text's words begin;
    ``only_ascii`` lowers no letters but A-Z.

    Text i has the words ``first[i]:first[i + 1]``; null and blank texts have none."""
    plain = pc.fill_null(texts, "").cast(pa.large_string())
    plain = plain if only_ascii else pc.utf8_lower(plain)
    plain = pc.utf8_trim(pc.replace_substring_regex(plain, SPACES, " "), " ")
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[plain.offset : plain.offset + len(plain) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[: bounds[-1]] if data else np.zeros(0, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if only_ascii:
        raw = lowered(raw)
    letter = raw != 32
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    table = powers(BYTE_BASE, int(lengths.max()))
    terms = np.where(letter, (raw.astype(np.uint64) + np.uint64(1)) * table[place], np.uint64(0))
    return mix(np.add.reduceat(terms, starts)), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs begin. A text with fewer
    words, but not none, has one run of all its words."""
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(powers(WORD_BASE, width)):
        term = np.zeros(len(words), np.uint64)
        term[: len(words) - k] = words[k:] * factor
        total += np.where(at + k < ends, term, np.uint64(0))
    valid = at + width <= ends
    valid[first[:-1][counts > 0]] = True
    kept = np.flatnonzero(valid)
    return mix(total[kept]), np.searchsorted(kept, first)


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's whole word sequence; 0 for texts without words."""
    counts = np.diff(first)
    out = np.zeros(len(counts), np.uint64)
    if len(words):
        place = np.arange(len(words)) - np.repeat(first[:-1], counts)
        terms = words * powers(WORD_BASE, int(counts.max()))[place]
        out[counts > 0] = mix(np.add.reduceat(terms, first[:-1][counts > 0]))
    return out
