"""Collocations and periodic runs on small rows, against plain brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from diamondlake.llm import collocations
from diamondlake.llm.collocations import mine_collocations
from diamondlake.llm.repetitions import digest_runs, periodic_runs, sequence_runs

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, runs long"


def rows_of(texts: list[tuple]) -> list[tuple]:
    return [(i, text, lang, 1, "clashing", None) for i, (text, lang) in enumerate(texts)]


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_phrases(rows: list[tuple], min_count: int, kept: int) -> list[tuple]:
    uses, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                uses[lang].update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, counts in uses.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1) if j - i < len(p) and often[p[i:j]] == a}
        scored = []
        for p in often.keys() - hidden:
            score, _, left, right = min(
                (1000 * often[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]],
                 counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:kept])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts in few words, with line ends, punctuation, copies and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 3))) for _ in range(40)] + ["en", "A b"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", "! "]
    found = [("".join(w + rng.choice(gaps) for w in rng.choices(words, k=rng.randint(1, 90))),
              rng.choice(["en", "de", None])) for _ in range(60)]
    found += found[:9] + [(None, "en"), ("", None), (" \t", "de"), ("...", "xx"), ("one", "xx")]
    return found + [("so it is " * 3000, "en"), ("X" * 9000, "de"), ("a b\r\n" * 50, "de")]


@pytest.mark.parametrize("share", [8, 10**9])
def test_collocations_are_those_of_all_phrases(spark, texts, share):
    # With a share that draws next to nothing, only the passes for missed phrases find them.
    rows = rows_of(texts)
    docs = spark.createDataFrame(rows, SCHEMA)
    want = best_phrases(rows, 4, 300)
    assert sorted(map(tuple, mine_collocations(docs, 4, 300, share).collect())) == want
    assert any(len(phrase.split(" ")) > 3 for _, _, phrase, *_ in want)


def test_counted_phrases_leave_in_small_parts(monkeypatch):
    monkeypatch.setattr(collocations, "PART_PHRASES", 50, raising=False)
    words = [f"w{i}" for i in range(400)]
    every = SimpleNamespace(value=np.full(1024, 2**64 - 1, dtype=np.uint64))
    rows = pa.record_batch([pa.array(["en"]), pa.array([" ".join(words)])], ["lang", "text"])
    parts = list(collocations._count(iter([rows]), [every]))
    assert max(part.num_rows for part in parts) <= 50
    want = {"en\n" + " ".join(words[i:i + size]): 1 for size in range(1, 6)
            for i in range(401 - size)} | {"en\n": 400}
    assert {key: n for part in parts for key, n in zip(*map(pa.Array.to_pylist, part.columns))} == want


def all_runs(words: list, min_repeats: int = 4, min_words: int = 6) -> list[tuple]:
    """(start, period, length) of all runs, by trying every period."""
    found: dict = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(min_words, min_repeats * period) and i > start:
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(4)
    for _ in range(1500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 40))
        if words:
            start = rng.randrange(len(words))
            period = rng.randint(1, len(words) - start)
            words = [words[i] if i < start else words[start + (i - start) % period]
                     for i in range(len(words))]
        repeats = rng.randint(2, 5)
        start, length, period = sequence_runs(np.array(words, dtype=np.int64), repeats)
        assert list(zip(start, period, length)) == all_runs(words, repeats)


def test_runs_of_whole_texts(spark, texts):
    phrases = [("a b " * n + "c " * n + "a b c d e f g " * 5 + "end", None) for n in range(1, 12)]
    rows = rows_of([*texts, *phrases, ("word x " * 20, "en"), ("\x0b1\x0c" * 8, None)])
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^ \t-\r]+", text or "")
        runs = all_runs(words) if len(words) < 5000 else [(0, 3, len(words))]
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda r: (r[2] / r[1], -r[0], -r[1]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        left = " ".join(word for i, word in enumerate(words) if i not in gone)
        want.append((doc_id, len(runs), *((most[0], most[2], most[1], 1000 * most[2] // most[1])
                                          if most else (None,) * 4),
                     *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, left))))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(row) for row in digest_runs(docs).orderBy("doc_id").collect()] == want
    assert sum(row[1] for row in want) > 20


def test_empty_tables_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_collocations(none).count() == 0 and periodic_runs(none).count() == 0
    docs = spark.createDataFrame([(None, "a " * 9, None, 1, "", 1)] * 2, SCHEMA)
    assert [(row.doc_id, row.collapsed) for row in periodic_runs(docs).collect()] == [(None, "a")] * 2
