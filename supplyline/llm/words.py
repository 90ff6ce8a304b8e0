"""Words of text arrays, coded as numbers for vectorised work in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(1099511628211)
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that any of their bits can be used on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; none may be empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    power = np.power(_PRIME, np.arange(int(sizes.max()) + 1, dtype=np.uint64))
    place = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    return mix(np.add.reduceat(mix(data) * power[place], ends - sizes))


def _coded(split: pa.Array, clean=None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    coded = pc.list_flatten(split).dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    if clean is not None:
        again = clean(words).dictionary_encode()
        words, word = again.dictionary, again.indices.to_numpy(zero_copy_only=False)[word]
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not filled.all():
        kept = filled[word]
        owner, word, words = owner[kept], (np.cumsum(filled) - 1)[word[kept]], words.filter(pa.array(filled))
    return words, owner.astype(np.int64), word.astype(np.int64)


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and per word of each text, in order: its text and its place among them.

    Words are split at ASCII white space after lower-casing A-Z. Null texts have none.
    """
    return _coded(pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))


def bare_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As ``plain_words``, but in lower case of any script and without ASCII punctuation around them."""
    return _coded(pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))), lambda w: pc.utf8_trim(w, _MARKS))


def phrase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """As ``plain_words``, with the piece that each word is in after its text. Punctuation and line ends separate pieces."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), "[.,;:!?\n-\r]")
    text = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    words, piece, word = _coded(pc.ascii_split_whitespace(pc.list_flatten(split)))
    return words, text[piece], piece, word
