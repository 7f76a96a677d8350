"""Token ids of whole texts as little-endian unsigned 32-bit integers.

The tokenizer never joins a word with a space after it, so every word with the
space before it is encoded once and its ids are reused wherever it returns.
"""

from __future__ import annotations

import os
import re
import weakref
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_PIECES = re.compile(r"\s*\S+|\s+")
#: White space to Python's patterns, but not to the tokenizer's.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Characters after a word that never share a token with it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Characters of different words after which an encoder forgets those it has not met lately.
REMEMBERED = 14_000_000
#: Characters of texts whose words are looked up together.
TOGETHER = 500_000


class Encoder:
    """Encodes texts by a tokenizer's JSON description. Control strings of the
    vocabulary are ordinary text here."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values()) + 1, bool)
        self.spaced[[i for t, i in tokens.items() if t.startswith("\u0120")]] = True  # stands for a space
        self.pieces: dict[str, bytes] = {}
        #: By word, the ids of a space and the word; None if the next space may belong to the word.
        self.words: dict[str, bytes | None] = {}
        #: Words remembered before the last clearing.
        self.earlier: dict[str, bytes | None] = {}
        self.size = 0

    def _remember(self, pieces: set[str]) -> None:
        if new := [p for p in pieces if p not in self.pieces]:
            self.size += sum(map(len, new)) + 8 * len(new)
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.pieces.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(new, found, strict=True))

    def _by_pieces(self, text: str) -> bytes:
        pieces = [text] if _SEPARATORS.search(text) else _PIECES.findall(text)
        self._remember(set(pieces))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _learn(self, words: set[str]) -> None:
        """Encode words in one go: each begins at the only token with a space."""
        self.size += len("".join(words)) + 8 * len(words)
        known = words & self.earlier.keys()
        self.words.update(zip(known, map(self.earlier.__getitem__, known), strict=True))
        words -= known
        whole, marked = set(filter(str.isalnum, words)), []
        for w in words - whole:
            core = w.rstrip(_MARKS)
            if not w or w[-1].isspace():
                self.words[w] = None
            elif len(core) == len(w) or not core or not core[-1].isalnum():
                whole.add(w)
            else:  # punctuation has tokens of its own
                marked.append((w, core, w[len(core) :]))
                if core not in self.words:
                    whole.add(core)
        if whole := list(whole):
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(whole)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
            own = map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))
            self.words.update(zip(whole, own, strict=True))
        for w, core, marks in marked:
            self.words[w] = self.words[core] + (self.pieces.get(marks) or self._by_pieces(marks))

    def _by_words(self, text: str, words: list[str]) -> bytes:
        if not text:
            return b""
        if words[0] and not words[0][-1].isspace():
            try:
                return self.pieces[words[0]] + b"".join([self.words[w] for w in words[1:]])
            except TypeError:  # several spaces or line breaks in a row
                pass
        return self._by_pieces(text)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        texts = iter(texts)
        while True:
            some, size = [], 0
            for text in texts:
                some.append(text or "")
                size += len(some[-1])
                if size > TOGETHER:
                    break
            if not some:
                return
            if self.size > REMEMBERED:
                self.pieces, self.earlier, self.words, self.size = {}, self.words, {}, 0
            split = [text.split(" ") for text in some]
            self._remember({words[0] for words in split})
            if new := set().union(*split).difference(self.words):
                self._learn(new)
            yield from map(self._by_words, some, split)


#: The encoders of a Python worker by their shared descriptions. Once other tasks run there,
#: Spark drops the description, and the words that its encoder remembers go with it.
_ENCODERS: weakref.WeakKeyDictionary[Broadcast[str], Encoder] = weakref.WeakKeyDictionary()


def encoder(description: Broadcast[str]) -> Encoder:
    """One encoder for all tasks of a Python worker that share ``description``."""
    if description not in _ENCODERS:
        _ENCODERS[description] = Encoder(description.value)
    return _ENCODERS[description]


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in the one that
    ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_description(spark: SparkSession, path: str) -> Broadcast[str]:
    """A tokenizer file's text for the executors, which may not see the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
