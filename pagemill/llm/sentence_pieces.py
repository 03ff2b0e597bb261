"""SentencePiece encoding of whole texts through a table of last pieces.

In byte-pair encoding every prefix of a text has one last piece.  Of all pieces that end
there, it is the one that stays whole beside the last piece of what comes before it.  An
automaton finds the pieces that end at each character, a test of two neighbouring pieces
chooses among them, and the ids are read off from the end of the text backwards.  The time
is in proportion to the text, also for a text without a single space.

Between two characters that stand side by side in no piece the text can be cut.  That is so
at spaces and most punctuation, so words are encoded on their own and each worker process
remembers those that it has met.
"""

from __future__ import annotations

import functools
import gc
import re
import string
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagemill.llm.tokens import ids_as_bytes
from pagemill.llm.workers import share_package, text_runs

SPACE = "▁"  # stands for a space in the pieces of a model
KNOWN = 500_000


class Merges:
    """The order in which a model joins neighbouring characters to pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores

        self.remembered_steps = functools.cache(self.steps)

    def steps(self, text: str) -> list[tuple[float, str, str]]:
        """The merges that make ``text``, best score first and of equal ones the leftmost:
        the score of each, and the first and last part of the text after it."""
        parts, done = list(text), []
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            joined = parts[best] + parts[best + 1]
            if joined not in self.scores:
                break
            parts[best:best + 2] = [joined]
            done.append((self.scores[joined], parts[0], parts[-1]))
        return done


class Piece:
    """A piece of the model and which pieces stay whole when it follows them."""

    def __init__(self, text: str, merges: Merges):
        self.text, self.merges = text, merges
        self.steps = merges.steps(text)
        self.after: dict[str, bool] = {}

    def follows(self, before: str) -> bool:
        """Run the merges of both pieces side by side, until one across the border would
        come first or both are done."""
        scores, none = self.merges.scores, (-np.inf, "", "")
        ahead, behind = iter(self.merges.remembered_steps(before)), iter(self.steps)
        end, start = before[-1:], self.text[0]
        next_before, next_own = next(ahead, none), next(behind, none)
        while before:
            across = scores.get(end + start, -np.inf)
            if across > next_before[0] and across >= next_own[0]:
                return False
            if next_before is next_own:
                break
            if next_before[0] >= next_own[0]:
                end, next_before = next_before[2], next(ahead, none)
            else:
                start, next_own = next_own[1], next(behind, none)
        return True


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with a BPE model, without
    begin and end ids; ids are given as little-endian 32-bit integers."""

    def __init__(self, library: SentencePieceProcessor):
        self.library = library
        bytes_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.of_unknown = lambda piece: ids_as_bytes([bytes_ids[b] for b in piece.encode()])
        special = lambda i: any(test(i) for test in (library.is_control, library.is_unknown, library.is_byte, library.is_unused))
        scores = {library.id_to_piece(i): library.get_score(i) for i in range(library.get_piece_size()) if not special(i)}
        self.ids = {piece: ids_as_bytes([library.piece_to_id(piece)]) for piece in scores}
        self.automaton = ahocorasick.Automaton()
        merges = Merges(scores)
        for piece in map(Piece, scores, repeat(merges)):
            # A piece that its own merges don't lead to never comes out of a text.
            if len(piece.text) == 1 or piece.steps and piece.steps[-1][1] == piece.text:
                self.automaton.add_word(piece.text, (len(piece.text) - 1, piece.text, piece.after, piece.follows))
        self.automaton.make_automaton()
        # Two characters that stand side by side in no piece always part the text.
        self.joined = {piece[i:i + 2] for piece in scores for i in range(len(piece) - 1)}
        letters = set("".join(scores))
        self.border = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in letters)
        apart = not any(pair[1] == SPACE != pair[0] for pair in self.joined)
        marks = "".join(c for c in string.punctuation + string.whitespace if not any(letter + c in self.joined for letter in string.ascii_letters))
        plain = f"{SPACE}*[a-zA-Z]++(?=[{SPACE}{re.escape(marks)}]|$)"
        self.words = re.compile(f"{plain}|{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+")
        self.known: dict[str, bytes] = {}

    def last_pieces(self, text: str) -> list[str]:
        """The last piece that ends with each character of ``text``.  A character that no
        piece holds stands for itself."""
        last: list[str] = []
        done = -1
        for end, (more, piece, after, follows) in self.automaton.iter(text):
            if end == done:
                continue
            if len(last) < end:
                last.extend(text[len(last):end])
            before = last[end - more - 1] if end > more else ""
            fits = after.get(before)
            if fits is None:
                fits = after[before] = follows(before)
            if fits:
                last.append(piece)
                done = end
        last.extend(text[len(last):])
        return last

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of parts of words, found in one pass with a border between them that no
        piece holds."""
        last = self.last_pieces(self.border.join(parts))
        start = 0
        for part in parts:
            end, ids = start + len(part) - 1, []
            while end >= start:
                piece = last[end]
                ids.append(self.ids.get(piece) or self.of_unknown(piece))
                end -= len(piece)
            ids.reverse()
            yield b"".join(ids)
            start += len(part) + 1

    def learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to those known."""
        known, parts = self.known, {word: self.cut(word) for word in words if not word.lstrip(SPACE).isascii()}
        new = list(words.difference(parts).union(*parts.values()).difference(known))
        known.update(zip(new, self.encode_parts(new)))
        known.update((word, b"".join(map(known.__getitem__, found))) for word, found in parts.items())

    def cut(self, word: str) -> list[str]:
        at = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[i:j] for i, j in zip([0, *at], [*at, len(word)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; null and empty texts have none."""
        if len(self.known) > KNOWN:
            self.known.clear()
        words = [self.words.findall(self.library.normalize(text)) if text else [] for text in texts]
        self.learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]


@functools.cache
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of this worker process for ``model_file``."""
    made = PieceEncoder(library(model_file))
    gc.freeze()  # it lasts as long as the process, so there is no need to look through it again
    return made


@functools.cache
def library(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``ids``): every whole text as the ids of its pieces, one row for each of
    ``docs``, repeated rows included.  Null and empty texts have an empty array."""
    share_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            at = 0
            for texts in text_runs(batch.column(1)):
                ids = pieces.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                                                 ["doc_id", "ids"])
                at += len(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(``doc_id``, ``ids``, ``text``): the text that the library makes of the ids of each
    row.  A null array gives a null text."""
    share_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = library(model_file).decode
        for batch in batches:
            ids = batch.column(1)
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [decode_ids(values[i:j].tolist()) if valid else None for i, j, valid in zip(ends, ends[1:], ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
