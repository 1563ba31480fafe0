"""Language identification by unigrams of word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, by the forward algorithm; that of a text is
the product over its words. Training is expectation-maximisation with the matching backward pass.

Words are runs between white space, in lower case and reduced to their letters. Runs of more than
``WORD_CHARS`` letters are scored in parts of that length, so texts without spaces are used whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.pieces import Memo, worker_memo
from diamondlake.llm.staging import staged
from diamondlake.llm.text import mix, text_slices

WORD_CHARS = 32
ROUNDS = 4
SAMPLE_DOCS = 1500
SCORED_BYTES = 4 << 20
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_FILTER_BITS = 20


class Vocabulary(NamedTuple):
    """Sorted hashes of the pieces, a bit filter that rejects most other strings, the longest size."""

    hashes: np.ndarray
    filter: np.ndarray
    longest: int


class Model(NamedTuple):
    """Learned languages and, per known piece and language, its probability.

    The last row is for single letters that no piece covers; it is the same in all languages.
    """

    languages: list[str]
    vocabulary: Vocabulary
    probability: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Lower-case pieces of letters in a sentencepiece model; a leading space is marked ``▁``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    kept = sorted(p for p in pieces if p == p.lower()
                  and (p.removeprefix("▁").isalpha() or p == "▁"))
    longest = max(map(len, kept))
    codes = np.zeros((len(kept), longest), dtype=np.uint64)
    for i, piece in enumerate(kept):
        codes[i, :len(piece)] = [ord(c) for c in piece]
    lengths = np.array([len(p) for p in kept])
    hashes = np.unique(np.concatenate([_hash_steps(codes[lengths == n], n)
                                       for n in np.unique(lengths)]))
    bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
    bits[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Vocabulary(hashes, bits, longest)


def _hash_steps(codes: np.ndarray, length: int) -> np.ndarray:
    h = np.zeros(len(codes), dtype=np.uint64)
    for k in range(length):
        h = _step(h, codes[:, k])
    return mix(h)


def _step(h: np.ndarray, code: np.ndarray) -> np.ndarray:
    return (h + code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def letters(word: str) -> str:
    found = _NOT_LETTERS.sub("", word).lower()
    # Figures such as ² are left over.
    return found if found.isalpha() else "".join(filter(str.isalpha, found))


class Lattice(NamedTuple):
    """Equally long words and the piece that spans each of their ranges, by (start, end).

    A piece is its row in the model; ranges without one are left out.
    """

    size: int
    length: int
    spans: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]


def lattices(words: list[str], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, Lattice]]:
    """(indices, lattice) per word length. Words carry their leading mark."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le", "surrogatepass"),
                              dtype="<u4").reshape(-1, length).astype(np.uint64)
        spans = {}
        for start in range(length):
            h = np.zeros(len(at), dtype=np.uint64)
            for end in range(start + 1, min(length, start + vocabulary.longest) + 1):
                h = _step(h, codes[:, end - 1])
                mixed = mix(h)
                maybe = np.flatnonzero(vocabulary.filter[mixed >> np.uint64(64 - _FILTER_BITS)])
                row = np.searchsorted(vocabulary.hashes, mixed[maybe])
                row[row == len(vocabulary.hashes)] = 0
                real = vocabulary.hashes[row] == mixed[maybe]
                which, row = maybe[real], row[real]
                if end == start + 1:  # a letter without a piece still has to be passed
                    every = np.full(len(at), len(vocabulary.hashes))
                    every[which] = row
                    which, row = np.arange(len(at)), every
                if len(which):
                    spans[start, end] = which, row
        yield at, Lattice(len(at), length, spans)


def forward(lattice: Lattice, probability: np.ndarray) -> np.ndarray:
    """Per position, word and language: the summed probability of all cuts up to there."""
    total = np.zeros((lattice.length + 1, lattice.size, probability.shape[1]))
    total[0] = 1.0
    for (start, end), (which, row) in sorted(lattice.spans.items(), key=lambda s: s[0][1]):
        total[end, which] += total[start, which] * probability[row]
    return total


def backward(lattice: Lattice, probability: np.ndarray) -> np.ndarray:
    """As ``forward``, from each position to the word's end."""
    total = np.zeros((lattice.length + 1, lattice.size, probability.shape[1]))
    total[-1] = 1.0
    for (start, end), (which, row) in sorted(lattice.spans.items(), key=lambda s: -s[0][0]):
        total[start, which] += total[end, which] * probability[row]
    return total


def word_parts(word: str) -> list[str]:
    """The word's letters in parts of at most WORD_CHARS, the first with the mark of a start."""
    found = letters(word)
    return ["▁" * (i == 0) + found[i:i + WORD_CHARS] for i in range(0, len(found), WORD_CHARS)]


def _expect(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, languages: list[str],
            probability: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Expected uses of each piece in each language, over this task's counted words."""
    uses = np.zeros_like(probability)
    for batch in batches:
        language = np.array([languages.index(x) for x in batch.column(0).to_pylist()], dtype=int)
        times = np.asarray(batch.column(2), dtype=float)
        parts = [(p, i) for i, w in enumerate(batch.column(1).to_pylist()) for p in word_parts(w)]
        owner = np.array([i for _, i in parts], dtype=int)
        for at, lattice in lattices([p for p, _ in parts], vocabulary):
            ahead, behind = forward(lattice, probability), backward(lattice, probability)
            own, n = language[owner[at]], times[owner[at]]
            scale = n / ahead[-1][np.arange(len(at)), own]
            for (start, end), (which, row) in lattice.spans.items():
                lang = own[which]
                part = ahead[start, which, lang] * behind[end, which, lang] \
                    * probability[row, lang] * scale[which]
                np.add.at(uses, (row, lang), part)
    piece, lang = np.nonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang),
                                      pa.array(uses[piece, lang])], ["piece", "lang", "uses"])


def train(labelled: DataFrame, vocabulary_path: str, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn piece probabilities from ``text`` and non-null ``lang``.

    Uses about ``sample_docs`` whole texts per language, drawn evenly by a hash of the text. The
    driver holds one number per piece and language. Without a labelled text no language is learned.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(labelled.groupBy("lang").count().collect())
    vocabulary, languages = read_vocabulary(vocabulary_path), sorted(sizes)
    if not languages:
        return Model([], vocabulary, np.zeros((len(vocabulary.hashes) + 1, 0)))
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_docs / n)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30)
    words = staged(labelled.where(drawn).select("lang", F.explode(F.split("text", r"\s+"))
                                                .alias("word"))
                   .groupBy("lang", "word").count(), "language-words")
    shape = len(vocabulary.hashes) + 1, len(languages)
    probability = np.full(shape, 1.0 / shape[0])
    for _ in range(ROUNDS):
        expect = partial(_expect, vocabulary=vocabulary, languages=languages,
                         probability=probability)
        uses = np.zeros(shape)
        found = words.mapInArrow(expect, "piece long, lang long, uses double") \
            .groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toArrow()
        uses[np.asarray(found["piece"]), np.asarray(found["lang"])] = np.asarray(found["uses"])
        probability = (uses + 0.1) / (uses + 0.1).sum(axis=0)
        probability[-1] = 1e-7
    return Model(languages, vocabulary, probability)


class _Scores(Memo):
    """Per word, the log probability in each language, and its number of letters."""

    def __init__(self, model: Model):
        self.model = model
        super().__init__(self.score)

    def clear(self) -> None:
        super().clear()
        self.logs = np.zeros((1024, len(self.model.languages) + 1))

    def add(self, base: int, new: list[str]) -> None:
        if base + len(new) > len(self.logs):
            grown = np.zeros((max(base + len(new), 2 * len(self.logs)), self.logs.shape[1]))
            grown[:base] = self.logs[:base]
            self.logs = grown
        self.logs[base:base + len(new)] = self.compute(new)

    def score(self, words: list[str]) -> np.ndarray:
        found = np.zeros((len(words), len(self.model.languages) + 1))
        parts = [(p, i) for i, w in enumerate(words) for p in word_parts(w)]
        owner = np.array([i for _, i in parts], dtype=int)
        for at, lattice in lattices([p for p, _ in parts], self.model.vocabulary):
            logs = np.log(np.maximum(forward(lattice, self.model.probability)[-1], 1e-300))
            np.add.at(found, (owner[at], slice(0, -1)), logs)
            np.add.at(found, (owner[at], -1), lattice.length)
        return found


def _scores(model: Model) -> _Scores:
    """The worker's scores of this model, kept from task to task."""
    name = hashlib.sha256(model.probability.tobytes()).digest()
    return worker_memo(("scores", name), lambda: _Scores(model))


def _middle_fit(logs: np.ndarray, words: np.ndarray, ends: np.ndarray,
                best: np.ndarray) -> np.ndarray:
    """Per text, the middle of its words' log probabilities per letter in its best language."""
    text = np.repeat(np.arange(len(best)), np.diff(ends))
    size = logs[words, -1]
    text, words, size = text[size > 0], words[size > 0], size[size > 0]
    fit = logs[words, best[text]] / size
    fit = fit[np.lexsort((fit, text))]
    counts = np.bincount(text, minlength=len(best))
    found = np.zeros(len(best))
    found[counts > 0] = fit[(np.cumsum(counts) - counts + counts // 2)[counts > 0]]
    return found


def _predict(batches: Iterator[pa.RecordBatch], model: Model,
             with_fit: bool) -> Iterator[pa.RecordBatch]:
    memo = _scores(model)
    names = np.array([*model.languages, "und"], dtype=object)
    for batch in batches:
        for row, _, offsets in text_slices(batch.column(1), SCORED_BYTES):
            texts = batch.column(1).slice(row, len(offsets) - 1).fill_null("").to_pylist()
            cut = [t.split() for t in texts]
            ends = np.cumsum([0, *map(len, cut)])
            words = memo.rows([w for c in cut for w in c])
            sums = np.zeros((len(texts), memo.logs.shape[1]))
            full = np.flatnonzero(np.diff(ends))
            if len(full):
                sums[full] = np.add.reduceat(memo.logs[words], ends[full], axis=0)
            logs, none = sums[:, :-1], sums[:, -1] == 0
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best = np.where(none, len(model.languages), logs.argmax(axis=1))
            score = np.where(none, 0.0, 1.0 / odds.sum(axis=1))
            found = {"row_key": batch.column(0).slice(row, len(texts)),
                     "lang_pred": pa.array(names[best], type=pa.string()),
                     "score": pa.array(score)}
            if with_fit:
                found["fit"] = pa.array(_middle_fit(memo.logs, words, ends, best))
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))


def identify(docs: DataFrame, model: Model, key: str = "doc_id",
             with_fit: bool = False) -> DataFrame:
    """Per row of ``docs``: ``key``, ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``score`` is the probability of the predicted language among the learned ones. Null texts and
    texts without a letter give ``und`` and 0, as do all texts if no language was learned. Ties go to
    the first language by name.

    ``with_fit`` adds ``fit``: how well that language explains the text, as the log probability per
    letter of its middle word. A few keys or addresses among the words don't change it much.
    """
    kind = dict(docs.dtypes)[key]
    if not model.languages:
        return docs.select(key, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           *[F.lit(0.0).alias("fit")] * with_fit)
    return docs.select(F.col(key).alias("row_key"), "text").mapInArrow(
        partial(_predict, model=model, with_fit=with_fit),
        f"row_key {kind}, lang_pred string, score double" + ", fit double" * with_fit) \
        .withColumnRenamed("row_key", key)
