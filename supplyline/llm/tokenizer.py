"""Vectorised tokenizer encoding inside Spark tasks.

The tokenizer file is read once where the job is built and shipped to the
tasks, so executors need no copy of it. For byte-level BPE tokenizers with
the standard word pattern, a single space or newline between two visible
characters always ends a piece, so a text is encoded word by word and each
distinct word of a batch only once. Texts with other white space, and all
other tokenizers, go through the library as a whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts that must be encoded whole: doubled, leading or trailing white space,
# or any white space besides space and newline.
_IRREGULAR = (
    r"(^|[ \n])([ \n]|$)|[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# Bytes that byte-level vocabularies write as themselves; the rest follow from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class TokenizerFile:
    """A tokenizer's file content: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"unknown tokenizer file type: {path}")
        self.digest = hashlib.sha256(self.kind.encode() + self.content).hexdigest()


class _WordCache(dict):
    """Text without inner white space, with or without a leading space -> its ids as bytes."""

    def __init__(self, tokenizer, entries: int):
        super().__init__()
        self.encode, self.model, self.entries = tokenizer.encode, tokenizer.model, entries
        rest = iter(range(256, 512))
        self.symbols = {b: b if b in _PRINTABLE else next(rest) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".,:;!?" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.lstrip(" ").isalpha():
            symbols = word.encode().decode("latin-1").translate(self.symbols)
            ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        else:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def spaced(self, word: str) -> bytes:
        """Ids of a word as split off: after its newline, which it still carries, or after a dropped space."""
        if word[:1] != "\n":
            return self[" " + word] if word else b""
        return self["\n"] + self[word[1:]] if len(word) > 1 else self["\n"]

    def trim(self) -> None:
        """Forget the oldest half once the cache is over its size."""
        if len(self) > self.entries:
            for word in list(islice(self, len(self) // 2)):
                del self[word]


class Encoder:
    """Encodes arrays of texts, without special tokens added, padding or truncation."""

    def __init__(self, kind: str, content: bytes, cache_entries: int = 400_000, chunk_bytes: int = 8 << 20):
        self.chunk_bytes = chunk_bytes
        self.words = None
        if kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            model = tokenizers.Tokenizer.from_str(content.decode())
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            if self._splits_at_spaces(json.loads(content)):
                self.words = _WordCache(model, cache_entries)

    @staticmethod
    def _splits_at_spaces(config: dict) -> bool:
        pre = config.get("pre_tokenizer") or {}
        return (
            pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and config.get("normalizer") is None and config["model"].get("type") == "BPE"
            and not config["model"].get("ignore_merges") and not config["model"].get("dropout")
            and config.get("truncation") is None and config.get("padding") is None
            and all(
                t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].isalpha())
                and not any(c.isspace() for c in t["content"])
                for t in config.get("added_tokens") or []
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts in order: all their ids, and the offset of each text's first id (one more at the end)."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < len(texts):
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + self.chunk_bytes, "right")))
            yield self._encode_chunk(texts.slice(begin, end - begin))
            begin = end

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words is None:
            return _concat([np.array(ids, np.uint32) for ids in self._encode(texts.to_pylist())])
        odd = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._encode_words(texts)
        plain_ids, plain_at = self._encode_words(texts.filter(pa.array(~odd)))
        whole = iter(self._encode(texts.filter(pa.array(odd)).to_pylist()))
        plain = (plain_ids[a:b] for a, b in zip(plain_at, plain_at[1:]))
        return _concat([np.array(next(whole), np.uint32) if x else next(plain) for x in odd])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        # Each word keeps the white space before it: "\n" stays, a space is implied. The newline
        # put before the text marks its first word; that newline's id is dropped again below.
        marked = pc.binary_join_element_wise(pa.scalar("\n"), texts, "")
        words = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        coded = words.flatten().dictionary_encode()
        known = list(map(self.words.spaced, coded.dictionary.to_pylist()))
        newline = len(self.words["\n"]) // 4
        self.words.trim()
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool, starts = np.frombuffer(b"".join(known), "<u4"), np.concatenate([[0], np.cumsum(lengths)[:-1]])
        codes = coded.indices.to_numpy()
        n = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.repeat(starts[codes] - ends[:-1], n) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy().astype(np.int64)
        at = ends[offsets - offsets[0]]
        keep = np.ones(len(ids), bool)
        for k in range(newline):
            keep[at[:-1] + k] = False
        return ids[keep], at - newline * np.arange(len(at))


def _concat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    at = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return np.concatenate(parts) if parts else np.empty(0, np.uint32), at.astype(np.int64)


_encoders: dict[str, Encoder] = {}


def encoder(shipped) -> Encoder:
    """The task's encoder for a broadcast ``TokenizerFile``, kept while the worker process lives."""
    file = shipped.value
    if file.digest not in _encoders:
        _encoders.clear()
        _encoders[file.digest] = Encoder(file.kind, file.content)
    return _encoders[file.digest]
