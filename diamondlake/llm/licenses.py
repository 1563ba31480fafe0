"""Licence scans: find known licence texts by their rarest words and the places these stand at.

A template is a licence text or phrase. Its rarest words over all documents are looked up in a
file. Each place where one stands proposes where the template would begin, and a beginning is
followed up if most of those words agree on it. The template is then found if its mandatory key
phrases stand in full near their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.text import Words, hash_words, scan_words, text_slices

# Label, phrase: the phrase is the whole template and every place of it counts.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
# Label, opening words of the licence or its usual notice, and the phrases that must stand there.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction", ("permission is hereby granted free of charge",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted", ("for any purpose with or without fee",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
     ("redistribution and use in source and binary forms",)),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License", ("apache license version 2 0",)),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
     ("gnu general public license",)),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free "
             "Software Foundation", ("gnu lesser general public license",)),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License",
     ("mozilla public license",)),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software",)),
    ("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
)
RARE_WORDS = 5
SLACK_WORDS = 8


class Template(NamedTuple):
    """Word hashes of a template, where its rarest words stand, and its key phrases."""

    label: str
    words: np.ndarray
    rare: np.ndarray
    keys: tuple[np.ndarray, ...]
    is_phrase: bool


def _texts() -> list[tuple[str, str, tuple[str, ...], bool]]:
    return [(label, text, (text,), True) for label, text in PHRASES] + \
        [(label, text, keys, False) for label, text, keys in NOTICES]


def _frequencies(batches: Iterator[pa.RecordBatch],
                 vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(len(vocabulary), dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            words = scan_words(data, offsets)
            at = np.searchsorted(vocabulary, words.hash)
            at[at == len(vocabulary)] = 0
            hit = vocabulary[at] == words.hash
            pairs = np.unique(words.row[hit] * len(vocabulary) + at[hit])
            seen += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(seen)],
                                     ["word", "files"])


def index_templates(docs: DataFrame) -> list[Template]:
    """Templates with their rarest words, by the number of all ``docs`` that hold each word.

    What comes to the driver is one count per template word.
    """
    hashed = [(label, hash_words(text), tuple(map(hash_words, keys)), phrase)
              for label, text, keys, phrase in _texts()]
    vocabulary = np.unique(np.concatenate([words for _, words, _, _ in hashed]))
    counts = docs.select("text").mapInArrow(partial(_frequencies, vocabulary=vocabulary),
                                            "word long, files long")
    files = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in counts.groupBy("word").agg(F.sum("files")).collect():
        files[word] = n
    found = []
    for label, words, keys, phrase in hashed:
        order = np.argsort(files[np.searchsorted(vocabulary, words)], kind="stable")
        found.append(Template(label, words, order[:RARE_WORDS], keys, phrase))
    return found


def _stands_at(words: Words, sought: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` where all sought words stand one after the other in one row."""
    starts = starts[(starts >= 0) & (starts + len(sought) <= len(words.hash))]
    for k, word in enumerate(sought):
        starts = starts[words.hash[starts + k] == word]
    return starts[words.row[starts] == words.row[starts + len(sought) - 1]]


def find_phrase(words: Words, template: Template) -> np.ndarray:
    """All places of a phrase, found from its rarest word."""
    rarest = int(template.rare[0])
    hits = np.flatnonzero(words.hash == template.words[rarest])
    return _stands_at(words, template.words, hits - rarest)


def find_notice(words: Words, template: Template) -> list[tuple[int, float]]:
    """(row, share of the template's words at their places) for each verified place."""
    proposals = [np.flatnonzero(words.hash == template.words[p]) - p for p in template.rare]
    starts, votes = np.unique(np.concatenate(proposals), return_counts=True)
    found = []
    for start in starts[2 * votes > len(template.rare)].tolist():
        at = np.arange(start, start + len(template.words))
        row = words.row[min(start + int(template.rare[0]), len(words.row) - 1)]
        first, end = words.first[row], words.first[row + 1]
        inside = (at >= first) & (at < end)
        share = float((words.hash[at[inside]] == template.words[inside]).sum() / len(at))
        near = np.arange(max(first, start - SLACK_WORDS),
                         min(end, start + len(at) + SLACK_WORDS))
        if all(len(_stands_at(words, key, near)) for key in template.keys):
            found.append((int(row), share))
    return found


def _scan(batches: Iterator[pa.RecordBatch], templates: list[Template]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(1)):
            words = scan_words(data, offsets)
            n = len(offsets) - 1
            places = np.zeros(n, dtype=np.int64)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            score = np.zeros(n)
            base: dict[int, set[str]] = {}
            labels: dict[int, set[str]] = {}
            for template in templates:
                if template.is_phrase:
                    starts = find_phrase(words, template)
                    rows = words.row[starts]
                    at = starts - words.first[rows]
                    np.add.at(places, rows, 1)
                    np.minimum.at(low, rows, at)
                    np.maximum.at(high, rows, at)
                    score[rows] = 1.0
                    for row in np.unique(rows).tolist():
                        base.setdefault(row, set()).add(template.label)
                        labels.setdefault(row, set()).add(template.label)
                else:
                    for row, share in find_notice(words, template):
                        score[row] = max(score[row], share)
                        labels.setdefault(row, set()).add(template.label)
            none = high < 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row0, n), pa.array(np.diff(words.first)), pa.array(places),
                pa.array(low, mask=none), pa.array(high, mask=none),
                pa.array([",".join(sorted(base.get(i, ()))) for i in range(n)]),
                pa.array([",".join(sorted(labels.get(i, ()))) for i in range(n)]),
                pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                 "labels", "score"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its licence phrases and labels.

    ``n_base`` counts all places of the phrases in ``PHRASES``; ``first_word`` and ``last_word``
    are their smallest and largest start in words from 0, or null. ``base_labels`` names the
    phrases found and ``labels`` also the notices, both sorted and comma-joined, else empty.
    ``score`` is the largest share of a found template's words that stand at their places. A null
    text is empty. Other columns are ignored.
    """
    templates = index_templates(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_scan, templates=templates),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")
