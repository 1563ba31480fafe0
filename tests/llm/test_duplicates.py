"""Exact and near duplicates, repeated strings and benchmark items against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondlake.llm import blocknames, decontaminate, mixing, neardups, substrings
from diamondlake.llm.suffixes import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, key long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall(lower(text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words \
        else frozenset()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, edited copies, a common passage, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    for text in found[:25]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        found += [text, text.upper(), " ".join(edited)]
    passage = " ".join(rng.choices(words, k=60))
    found += [f"{a} {passage}. {b}" for a, b in zip(found[:12], found[12:24])]
    found += [None, "", "  ", "!!", "É", "é", "one two", "One  two!", "so " * 900, "x" * 201,
              "ß" * 150, "word " * 20_000]
    return [(i, text, "clashing", 1) for i, text in enumerate(found)] + [(3, found[3], None, None)]


def test_equal_texts_share_a_name_whatever_the_fingerprint(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in texts:
        groups.setdefault(lower(text), []).append(doc_id)
    want = sorted((i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    for weak in (F.xxhash64, lambda *c: F.xxhash64(*c) % 3):
        rows = blocknames.exact_duplicates(docs, 512, weak).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
        assert sum(r.kept for r in rows) == len(groups)


def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(neardups, "BLOCK_TEXTS", 2)  # several blocks per prefix
    sets = [shingle_set(text) for _, text, *_ in texts]
    near = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
    classes = list(range(len(texts)))
    while True:
        lower_ids = [min([classes[i], *(classes[j] for j in range(len(texts)) if (i, j) in near)])
                     for i in range(len(texts))]
        if lower_ids == classes:
            break
        classes = lower_ids
    links = Counter(i for i, _ in near)
    want = sorted((texts[i][0], texts[classes[i]][0], links[i]) for i in range(len(texts)))
    docs = spark.createDataFrame(texts, SCHEMA)
    rows = neardups.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == want
    left = neardups.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(classes))


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(b"ab\x00"[:rng.randint(1, 3)], k=rng.randint(0, 25)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [500, 2])
def test_repeated_strings_go_and_nothing_else(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    size = substrings.LENGTH
    # Made-up log files: one line over and over, with a few changes.
    line = "2024-05-01 12:00:00 INFO request served in 12 ms\n"
    logs = [line * 4000 + "a changed line\n" + line * 9, line * 300 + "x" + line * 300 + "y"]
    rows = texts + [(5000 + i, log, "clashing", 1) for i, log in enumerate(logs)]
    raws = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    uses = Counter(hash(raw[i:i + size]) for _, raw in raws for i in range(len(raw) - size + 1))
    want = []
    for doc_id, raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            if uses[hash(raw[i:i + size])] > 1:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want.append((doc_id, len(raw), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]),
                     hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, substrings.remove_repeats(docs).collect())) == sorted(want)


@pytest.mark.parametrize("crowd", [500, 2])
def test_surroundings_of_a_crowded_window_share_strings(monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    rng = random.Random(5)
    rows, step = [], substrings.STEP
    for _ in range(900):
        low = rng.randint(0, step)
        high = rng.randint(low, step)
        around = ["a" * step, "a" * step]
        for _ in range(rng.randint(0, 3)):
            side, at = rng.randrange(2), rng.randrange(step)
            around[side] = around[side][:at] + rng.choice("bcd") + around[side][at + 1:]
        rows.append((rng.choice([1, 1, 1, 2, 3]), low, high, around[0][step - high:], around[1][:step - low]))
    strings = [{i: (window, i, before[high - i:] + after[:step - i]) for i in range(low, high + 1)}
               for window, low, high, before, after in rows]
    uses = Counter(string for own in strings for string in own.values())
    want = [[i for i, string in own.items() if uses[string] > 1] for own in strings]
    window, low, high = (np.array([row[i] for row in rows]) for i in range(3))
    data = np.frombuffer("".join(before + after for *_, before, after in rows).encode(), dtype=np.uint8)
    edge = np.cumsum(high - low + step) - (step - low)
    least, most = substrings.repeated_span(data, window.astype(np.uint64), edge, low, high)
    assert [(a, b) if a <= b else None for a, b in zip(least.tolist(), most.tolist())] \
        == [(own[0], own[-1]) if own else None for own in want]
    assert any(not own for own in want)


def test_benchmark_items_are_found_inside_long_texts(spark, texts):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abcdefghij", k=n))) for i, n in enumerate((9, 20, 70, 300))]
    items += [(10, None), (11, ""), (12, "only four words here"), (1, items[1][1])]
    planted = [(1000 + i, f"{texts[i][1]} {item} {texts[i + 1][1]}", "", 0)
               for i, (_, item) in enumerate(items[:4])]
    docs = texts + planted
    sets = [(doc_id, shingle_set(text)) for doc_id, text, *_ in docs]
    want = sorted((doc_id, item_id) for item_id, text in items if len(WORD.findall(text or "")) > 4
                  for doc_id, own in sets
                  if len(shingle_set(text) & own) >= 0.8 * len(shingle_set(text)))
    frame, bench = spark.createDataFrame(docs, SCHEMA), \
        spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(frame, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == want and len(want) >= 5
    kept = decontaminate.remove_contaminated(frame, bench)
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in want}


def test_short_benchmark_items_are_all_found(spark):
    """Made-up items of five to eight words, at the start of a text and inside it."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    items = [(i, " ".join(rng.choices(words, k=5 + i % 4))) for i in range(2000)]
    docs = [(i, " ".join([*rng.choices(words, k=i // 4 % 2 * rng.randint(1, 60)), item,
                          *rng.choices(words, k=60)])) for i, item in items]
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, i, 1.0) for i, _ in items]


def test_items_under_five_words_are_found_at_every_place(spark):
    """Made-up items of one to four words against texts from the same few words."""
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=1 + i % 4))) for i in range(200)]
    docs = [(i, ", ".join(rng.choices(words, k=i % 90))) for i in range(400)] + [(-1, None)]

    def padded(text):
        return f" {' '.join(WORD.findall(lower(text)))} "

    want = sorted((d, i) for d, text in docs for i, item in items if padded(item) in padded(text))
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), \
        spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(frame, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == want
    # One or two words also stand in clean texts.
    long_enough = {i for i, item in items if len(item.split()) > 2}
    kept = {r.doc_id for r in decontaminate.remove_contaminated(frame, bench).collect()}
    assert kept == {d for d, _ in docs} - {d for d, i in want if i in long_enough}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (blocknames.exact_duplicates(docs), neardups.near_duplicates(docs),
                   substrings.remove_repeats(docs), decontaminate.find_items(docs, bench)):
        assert result.count() == 0


def test_stages_keep_columns_with_the_names_they_use_themselves(spark):
    names = ("found_id", "mixed_id", "times", "mixed_pass", "row", "kept_row")
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.lit("one two three four five six")
                                 .alias("text"), F.lit("a").alias("source"),
                                 *(F.lit("own").alias(name) for name in names))
    bench = spark.createDataFrame([(1, "not in any of these texts")], "item_id long, text string")
    for left, n in ((decontaminate.remove_contaminated(docs, bench), 6),
                    (neardups.drop_near_duplicates(docs), 1), (mixing.apply_mix(docs), 6)):
        assert left.columns == docs.columns
        assert left.count() == left.where(" and ".join(f"{name} = 'own'" for name in names)).count() >= n
