"""A tokenizer shipped to the executors, and a memo of what it says about each distinct piece.

Text repeats its words far more often than it brings new ones. So a task looks up each piece in a
dictionary and asks the tokenizers library only about the new ones. The memo lives in the Python
worker and serves all its tasks, until another kind of memo is asked for. It starts afresh once it
holds ``MEMO_PIECES`` pieces or ``MEMO_CHARS`` characters. Both bound memory and change no result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

MEMO_PIECES = 500_000
MEMO_CHARS = 20_000_000


class Memo:
    """Rows of an array that grows: one row (or run of values) per distinct piece."""

    def __init__(self, compute: Callable[[list[str]], list]):
        self.compute = compute
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.chars = 0
        self.counts = np.zeros(1024, dtype=np.int64)

    def rows(self, pieces: Sequence[str]) -> np.ndarray:
        """The row of each piece. Rows hold until the next call."""
        if len(self.index) > MEMO_PIECES or self.chars > MEMO_CHARS:
            self.clear()
        found = np.fromiter(map(self.index.get, pieces, repeat(-1)), dtype=np.int64,
                            count=len(pieces))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = list(dict.fromkeys(pieces[i] for i in missing.tolist()))
            base = len(self.index)
            self.add(base, new)
            self.index.update(zip(new, range(base, base + len(new))))
            self.chars += sum(map(len, new))
            found[missing] = np.fromiter((self.index[pieces[i]] for i in missing.tolist()),
                                         dtype=np.int64, count=len(missing))
        return found

    def add(self, base: int, new: list[str]) -> None:
        self.counts = _room(self.counts, base + len(new))
        self.counts[base:base + len(new)] = self.compute(new)


_kept: list[tuple[Hashable, Memo]] = []


def worker_memo(name: Hashable, build: Callable[[], Memo]) -> Memo:
    """The memo that this Python worker keeps under ``name``; it drops the one kept before."""
    if not _kept or _kept[0][0] != name:
        _kept.clear()
        _kept.append((name, build()))
    return _kept[0][1]


class IdMemo(Memo):
    """Keeps the token ids of each piece, one after the other in one array."""

    def clear(self) -> None:
        super().clear()
        self.ids = np.zeros(4096, dtype=np.int32)
        self.starts = np.zeros(1024, dtype=np.int64)
        self.used = 0

    def add(self, base: int, new: list[str]) -> None:
        found = self.compute(new)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(new))
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.int32,
                           count=int(lengths.sum()))
        self.counts = _room(self.counts, base + len(new))
        self.starts = _room(self.starts, base + len(new))
        self.ids = _room(self.ids, self.used + len(flat))
        self.counts[base:base + len(new)] = lengths
        self.starts[base:base + len(new)] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)

    def spell(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the given rows, in their order."""
        lengths = self.counts[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self.starts[rows] - (ends - lengths), lengths)
        return self.ids[at]


class HashedIds(IdMemo):
    """An ``IdMemo`` that knows pieces by 64-bit hashes, so that most never become strings."""

    def clear(self) -> None:
        super().clear()
        self.known = np.zeros(0, dtype=np.uint64)
        self.row = np.zeros(0, dtype=np.int64)

    def find(self, hashes: np.ndarray, read: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """The row of each hash; ``read`` gives the pieces at some indices. Rows hold until the next call."""
        if len(self.known) > MEMO_PIECES or self.chars > MEMO_CHARS:
            self.clear()
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != unique[inside]
        if new.any():
            pieces, base = read(first[new]), len(self.known)
            self.add(base, pieces)
            self.chars += sum(map(len, pieces))
            self.known = np.insert(self.known, at[new], unique[new])
            self.row = np.insert(self.row, at[new], np.arange(base, base + len(pieces)))
            at = np.searchsorted(self.known, unique)
        return self.row[at][which]


def _room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    grown = np.zeros(max(size, 2 * len(values)), dtype=values.dtype)
    grown[:len(values)] = values
    return grown


def read_definition(path: str) -> str:
    """The tokenizer file's text, to be sent to the executors. Vocabularies are a few MB."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
    return Tokenizer.from_str(definition)


def special_strings(tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


# A word of Latin letters and the ASCII symbols behind it: every pre-tokenizer here parts the two.
WORD_AND_SYMBOLS = re.compile(r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-įı-ɏ]+)([!-/:-@\[-`{-~]*)\Z")


class PieceEncoder:
    """Ids of text pieces, exactly as the tokenizer gives them for each piece alone.

    Most pieces are a Latin word with symbols behind it. These two parts repeat far more than the
    pieces do, so each is merged once and kept. Every other piece goes through the whole tokenizer.
    """

    def __init__(self, tokenizer, lower_case: bool = False):
        self.tokenizer, self.lower_case = tokenizer, lower_case
        self.parts: dict[str, tuple[int, ...]] = {"": ()}
        cut = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[int, str] = {}  # the byte-level alphabet, as the library has it
        for code in range(0x20, 0x250):
            self.letters.update(zip(chr(code).encode(), cut.pre_tokenize_str(chr(code))[0][0]))

    def part(self, text: str) -> tuple[int, ...]:
        found = self.parts.get(text)
        if found is None:
            symbols = text.encode().decode("latin-1").translate(self.letters)
            found = self.parts[text] = tuple(
                [t.id for t in self.tokenizer.model.tokenize(symbols)])
        return found

    def encode(self, pieces: list[str]) -> list[Sequence[int]]:
        if len(self.parts) > MEMO_PIECES:
            self.parts = {"": ()}
        ids: list[Sequence[int]] = []
        rest = []
        for i, piece in enumerate(pieces):
            match = WORD_AND_SYMBOLS.match(piece.lower() if self.lower_case else piece)
            if match:
                ids.append(self.part(match[1]) + self.part(match[2]))
            else:
                ids.append(())
                rest.append(i)
        whole = self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                 add_special_tokens=False)
        for i, encoding in zip(rest, whole):
            ids[i] = encoding.ids
        return ids

    def encode_words(self, pieces: list[str]) -> list[Sequence[int]]:
        """``encode`` for pieces that are mostly single words, each asked for once; keeps nothing."""
        ids: list[Sequence[int]] = []
        rest = []
        merge, space = self.tokenizer.model.tokenize, self.letters[0x20]
        for i, piece in enumerate(pieces):
            if piece.isascii() and piece.removeprefix(" ").isalpha():
                # Other ASCII letters stand for themselves in the byte-level alphabet.
                ids.append([token.id for token in merge(piece.replace(" ", space))])
            else:
                ids.append(())
                rest.append(i)
        whole = self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                 add_special_tokens=False)
        for i, encoding in zip(rest, whole):
            ids[i] = encoding.ids
        return ids
