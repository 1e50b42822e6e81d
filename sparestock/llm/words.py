"""Word and shingle hashes of whole texts, computed in NumPy inside Spark tasks.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  In UTF-8 none of these bytes occurs inside a
longer character, so words are found on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes hashed at a time; the temporary arrays take about 60 times as much.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20_250_101)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# For models: only digits, letters and all that is not ASCII, so that "word," counts as "word".
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SHINGLE_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_chunk(texts: list[bytes], codes: np.ndarray, letters: np.ndarray, most_bytes: int | None) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = letters[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) == 0:
        return [np.empty(0, np.uint64) for _ in texts]
    lengths = ends - starts
    places = np.full(int(lengths.max()), _PLACE)
    places[0] = 1
    places = np.cumprod(places, dtype=np.uint64)
    text = data[inside]
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    within = np.arange(len(text)) - np.repeat(first, lengths)
    values = codes[text] * places[within]
    if most_bytes:
        values *= within < most_bytes
    hashes = mix(np.add.reduceat(values, first))
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, bounds[:-1]))


def word_hashes(
    texts: list[str | None], lower: bool = True, terms: bool = False, most_bytes: int | None = None
) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order.

    A null text has no words.  ``lower`` folds A-Z to a-z and leaves other letters alone.
    With ``terms``, ASCII punctuation separates words too.
    ``most_bytes`` hashes no more than the beginning of each word.
    """
    letters = _IN_TERM if terms else _IN_WORD
    codes = _LOWER_CODES if lower else _BYTE_CODES
    chunk: list[bytes] = []
    held = 0
    for text in texts:
        encoded = (text or "").encode("utf-8", "surrogatepass")
        if chunk and held + len(encoded) > CHUNK_BYTES:
            yield from _hash_chunk(chunk, codes, letters, most_bytes)
            chunk, held = [], 0
        chunk.append(encoded)
        held += len(encoded)
    if chunk:
        yield from _hash_chunk(chunk, codes, letters, most_bytes)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    n = min(size, len(words))
    if n == 0:
        return np.empty(0, np.uint64)
    runs = len(words) - n + 1
    total = np.full(runs, np.uint64(n))
    for place in range(n):
        total += words[place : place + runs] * _SHINGLE_PLACES[place]
    return np.unique(mix(total))


PREFIX_BYTES = (4, 5, 6)


def term_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, sorted distinct hashes of its terms and of their first few bytes.

    The beginnings let a model know a word again in other inflections.
    """
    terms = list(word_hashes(texts, terms=True))
    starts = [list(word_hashes(texts, terms=True, most_bytes=n)) for n in PREFIX_BYTES]
    for i, own in enumerate(terms):
        parts = [mix(other[i] + np.uint64(n)) for n, other in zip(PREFIX_BYTES, starts)]
        yield np.unique(np.concatenate([own, *parts]))
