"""Encoding whole texts with a public tokenizer file, fast enough for a whole corpus.

A text is cut at single spaces between words, which no token spans, and each distinct
word is encoded once per worker process.  Natural text repeats its words, so most of
them are then found in a dictionary instead of being merged again.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer

KNOWN_WORDS = 600_000
LONGEST_WORD = 48


class NotSeparable(Exception):
    """A piece of text whose tokens may depend on the text around it."""


LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Tokens end wherever letters, digits and marks meet.  An apostrophe may begin a token with
# letters and other characters may combine with those before them, so they are left out.
PLAIN = re.compile(f"[{LETTERS}]+")
RUNS = re.compile(rf"[{LETTERS}]+|[0-9]+|[!-&(-/:-@\[-`{{-~]+|\n(?!\n)")


class WordIds(dict):
    """Token ids of each word as it stands after a single space, found on first use."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode = lambda text: ids_as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        self.model = tokenizer.model
        self.special = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
        # How the tokenizer's model sees letters: a mark for a space before them, if it keeps
        # one, lower case, if it folds case, and its own signs for letters beyond ASCII.  One
        # without a mark drops white space.
        sees = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)[0][0]
        self.mark = sees(" a")[:-1]
        self.folds = sees("A") == sees("a")
        self.seen = {i: sees(chr(i)) for i in range(256) if re.match(f"[{LETTERS}]", chr(i))}
        self.runs: dict[str, bytes] = {}

    def folded(self, text: str) -> str:
        """``text`` in lower case and without line breaks if the tokenizer reads it so anyway;
        words repeat more often then.  Beyond Latin-1 lower case may depend on the letters
        around."""
        if not self.mark:
            text = text.replace("\n", " ")
        if self.folds:
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return text
            lower = text.lower()
            if not any(token in lower for token in self.special):
                return lower
        return text

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and len(word) <= LONGEST_WORD and (word.isascii() or PLAIN.fullmatch(word)):
            self[word] = ids = ids_as_bytes([t.id for t in self.model.tokenize(self.mark + word.translate(self.seen))])
            return ids
        if not word and not self.mark:
            return b""
        if not word or word[0].isspace() or word[-1].isspace() or len(word) > LONGEST_WORD:
            raise NotSeparable
        runs = RUNS.findall(word)
        if sum(map(len, runs)) < len(word) or len(runs) > 1 and any(token in word.lower() for token in self.special):
            self[word] = self.encode(" " + word)
        elif len(runs) == 2 and runs[0] in self:
            self[word] = self[runs[0]] + self.known_run(runs[1], "")
        else:
            self[word] = self.known_run(runs[0], " ") + b"".join([self.known_run(run, "") for run in runs[1:]])
        return self[word]

    def known_run(self, run: str, before: str) -> bytes:
        key = before + run
        if key not in self.runs:
            self.runs[key] = self.encode_run(run, before)
        return self.runs[key]

    def encode_run(self, run: str, before: str) -> bytes:
        if run[0].isalpha():
            return ids_as_bytes([t.id for t in self.model.tokenize(self.mark * len(before) + run.translate(self.seen))])
        return self.encode(before + run)

    def clear(self) -> None:
        super().clear()
        self.runs.clear()


@functools.lru_cache(256)
def packer(count: int) -> Callable[..., bytes]:
    return struct.Struct(f"<{count}I").pack


def ids_as_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return packer(len(ids))(*ids)


class WordCachedEncoder:
    """Encodes texts to token ids, given as little-endian unsigned 32-bit integers.

    ``encode`` gives exactly the ids of ``Tokenizer.encode(text,
    add_special_tokens=False)``.  That gives the string of a special token in a text the id
    of that token; with ``literal`` it is read as ordinary text.  Null and empty texts have
    no ids.  A text with runs of white space or very long words is encoded in one go.
    Memory is bounded: the dictionary of known words is emptied when it holds
    ``KNOWN_WORDS``.
    """

    def __init__(self, tokenizer_file: str, literal: bool = False):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = literal
        self.words = WordIds(tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        first, *rest = self.words.folded(text).split(" ")
        if not rest or not first or first[-1].isspace():
            return self.words.encode(text)
        try:
            return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest))
        except NotSeparable:
            return self.words.encode(text)


@functools.cache
def encoder(tokenizer_file: str, literal: bool = False) -> WordCachedEncoder:
    """The encoder of this worker process for ``tokenizer_file``."""
    return WordCachedEncoder(tokenizer_file, literal)
