"""Token ids of whole texts, encoding each distinct word once per Python worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: A white space before a blank: the blank then may share a token with its neighbour.
_RUN = re.compile(r"\s ")
#: Places before a blank that follows no white space; every tokenizer here starts a token there.
_BEFORE_BLANK = re.compile(r"(?<!\s)(?= )")
_STOPS = ".,;:!?"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never span a single blank.

    Byte-level and word-level BPE both split a text before each blank that stands alone, so the
    ids of a text are those of its words in turn.  ``encode`` looks words up in a table and has the
    library encode the missing ones, many in one call.  The table is emptied when it holds
    ``max_words`` entries, which bounds its memory; the ids do not depend on it.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        #: Whether the blank before a word is part of its first token.
        self.spaced = self._ids(" a") != self._ids("a")
        self.lead = " " if self.spaced else ""
        #: What ends each word of a joined call; its last id occurs nowhere else.
        self.mark = self._ids("a \x01")[len(self._ids("a")):]
        #: By id, whether a token starts (byte-level) or ends (word-level) a word.
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.edge = np.array([t.startswith("\u0120") if self.spaced else t.endswith("</w>") for t in tokens])
        self.words: dict[str, bytes] = {}  # after a blank
        self.starts: dict[str, bytes] = {}  # exactly as given

    def _ids(self, text: str) -> list[int]:
        # The batch call gives the same ids without working out each token's place in the text.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _exact(self, text: str) -> bytes:
        found = self.starts.get(text)
        if found is None:
            if len(self.starts) >= 100_000:
                self.starts.clear()
            found = np.asarray(self._ids(text), dtype="<u4").tobytes()
            if len(text) <= 64:
                self.starts[text] = found
        return found

    def _learn(self, missing: set[str]) -> None:
        parts = {word: self._cut(word) for word in missing}
        cores = {core for core, _ in parts.values()}.difference(self.words)
        self._learn_words([w for w in cores if w.isalpha() and len(w) <= 64])
        self._learn_marked([w for w in cores if w and w not in self.words and "\x01" not in w and len(w) <= 64])
        for word in cores:
            if word not in self.words:
                self.words[word] = np.asarray(self._ids(self.lead + word), dtype="<u4").tobytes()
        for word, (core, rest) in parts.items():
            if rest:
                self.words[word] = self.words[core] + b"".join(map(self._exact, rest))

    def _learn_words(self, words: list[str]) -> None:
        """Encode words of letters in one call and part their ids where tokens start or end a word.

        Each word has at least one such token; where one has more (a letter that its lower case
        spells with a mark), the numbers differ and all are left to the slower way.
        """
        ids = np.asarray(self._ids("".join([f" {w}" for w in words])), dtype="<u4")
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(words) or not words:
            return
        ends = [*edges[1:].tolist(), len(ids)] if self.spaced else (edges + 1).tolist()
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.words[word] = data[4 * start:4 * end]
            start = end

    def _learn_marked(self, words: list[str]) -> None:
        """Encode words in one call, each followed by a mark."""
        ids = np.asarray(self._ids("".join([f" {w} \x01" for w in words])), dtype="<u4")
        ends = np.flatnonzero(ids == self.mark[-1])
        if len(ends) == len(words):
            data, start, before = ids.tobytes(), 0, len(self.mark) - 1
            for word, end in zip(words, ends.tolist(), strict=True):
                self.words[word] = data[4 * start:4 * (end - before)]
                start = end + 1

    @staticmethod
    def _cut(word: str) -> tuple[str, list[str]]:
        """A word's start and the parts after it, cut at places where every tokenizer here starts a token."""
        head, line, tail = word.partition("\n")
        rest = []
        if line and head and tail and not (head[-1].isspace() or tail[0].isspace()):
            word, rest = head, [line, tail]
        core = word.rstrip(_STOPS)
        # A last letter whose lower case ends in a mark, such as a dotted capital I, shares that mark's token with a stop.
        if core != word and core and core[-1].isalpha() and core[-1].lower()[-1].isalpha():
            return core, [word[len(core):], *rest]
        return word, rest

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.spaced and _RUN.search(text):
            first, *rest = _BEFORE_BLANK.split(text)
            if any(part[1:2].isspace() or part[-1].isspace() for part in rest):
                return b"".join(map(self._exact, [first, *rest]))
            rest = [part[1:] for part in rest]
        else:
            first, *rest = text.split(" ")
        words = self.words
        try:
            return self._exact(first) + b"".join([words[w] for w in rest])
        except KeyError:
            missing = set(rest).difference(words)
            if len(words) + 2 * len(missing) > self.max_words:
                words.clear()
                missing = set(rest)
            self._learn(missing)
            return self._exact(first) + b"".join([self.words[w] for w in rest])


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
