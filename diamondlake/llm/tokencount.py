"""Token counts without tokenizing every word: most words are known to be one token.

``single_tokens`` proves once, with the tokenizer itself, which strings of its vocabulary encode
alone as one token. A task looks up each pre-token there, a word in lower case and the symbols
behind it, and merges only words with another part, each once per worker. Texts are cut at white space, which is exact for tokenizers that drop white space
before they merge; ``count_tokens`` refuses others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.pieces import (WORD_AND_SYMBOLS, Memo, PieceEncoder, load_tokenizer,
                                     read_definition, worker_memo)
from diamondlake.llm.text import text_slices

# str.split() also cuts at these separators, which the tokenizer counts as symbols.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_SPACE = re.compile(r"(?:(?![\x1c-\x1f])\s)+")


def single_tokens(tokenizer) -> frozenset[str]:
    """Strings of the vocabulary that the tokenizer encodes alone as exactly one token."""
    words = sorted({tokenizer.decode([i]).strip()
                    for i in range(tokenizer.get_vocab_size())} - {""})
    words = list(dict.fromkeys(w.removesuffix("</w>") for w in words))
    found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, found) if len(e.ids) == 1)


def cut_at_space(text: str) -> list[str]:
    if any(s in text for s in _SEPARATORS):
        return [p for p in _SPACE.split(text) if p]
    return text.split()


def known_count(word: str, singles: frozenset[str]) -> int:
    """Number of tokens of a word whose pre-tokens are all single tokens, else 0."""
    if word in singles:
        return 1
    match = WORD_AND_SYMBOLS.match(word.lower())
    if match is None or match[1] not in singles:
        return 0
    return 1 if not match[2] else 2 * (match[2] in singles)


def _memo(definition: str, singles: frozenset[str]) -> Memo:
    def build() -> Memo:
        encoder = PieceEncoder(load_tokenizer(definition), lower_case=True)

        def compute(words: list[str]) -> np.ndarray:
            counts = np.array([known_count(word, singles) for word in words], dtype=np.int64)
            rest = np.flatnonzero(counts == 0).tolist()
            counts[rest] = list(map(len, encoder.encode([words[i] for i in rest])))
            return counts

        return Memo(compute)

    return worker_memo(("counts", definition), build)


def _count(batches: Iterator[pa.RecordBatch], definition: str,
           singles: frozenset[str]) -> Iterator[pa.RecordBatch]:
    memo = _memo(definition, singles)
    for batch in batches:
        texts = batch.column(1).fill_null("")
        for row, _, offsets in text_slices(texts):
            cut = [cut_at_space(t) for t in texts.slice(row, len(offsets) - 1).to_pylist()]
            rows = memo.rows([word for words in cut for word in words])
            ends = np.cumsum(np.fromiter(map(len, cut), dtype=np.int64, count=len(cut)))
            sums = np.concatenate(([0], np.cumsum(memo.counts[rows])))[ends]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(cut)), pa.array(np.diff(offsets)),
                 pa.array(np.diff(sums, prepend=0))], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per document: ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.

    A null text is empty and has no tokens. Repeated rows are counted each. Other columns are
    ignored.
    """
    definition = read_definition(tokenizer_path)
    tokenizer = load_tokenizer(definition)
    if len(tokenizer.encode("a \n a", add_special_tokens=False).ids) != \
            2 * len(tokenizer.encode("a", add_special_tokens=False).ids):
        raise ValueError("the tokenizer keeps white space; its texts cannot be cut there")
    count = partial(_count, definition=definition, singles=single_tokens(tokenizer))
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
