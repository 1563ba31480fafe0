"""Language, licences, tokens, chat strings and source mixing on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from diamondlake.llm import chat, langid, licenses, mixing, tokencount, tokenfile
from diamondlake.llm.pieces import load_tokenizer, read_definition
from diamondlake.session import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a  b ", "x \n y\n\n z  ", "a<|endoftext|>b  <|endoftext|> c", "\0 a \0",
       "it's  we'll 'tis\t\t a", "日本語 テキスト　は", "12 345,67 -- ...  !", "\r\n \r\n a",
       "É ê  \x1c x \x1f", "🙂 🙂🙂 a", "ΑΣ Σ", "İstanbul", "é ́e", "word, word. Word's",
       "never ending " * 9000, "x" * 70_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clashing") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string")


def test_token_files_hold_the_tokenizers_ids(spark):
    path, out = os.path.join(FOLDER, "byte_bpe_50k.json"), scratch_path(spark, "test-tokens")
    docs = frame(spark, ODD)
    tokenfile.write_tokens(docs, out, path)
    tokenizer, start, want = load_tokenizer(read_definition(path)), 0, []
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(map(tuple, tokenfile.read_tokens(spark, out, with_ids=True).collect())) == want


def test_ids_of_any_width_survive_packing():
    ids = np.concatenate([np.arange(70_000), np.zeros(5, dtype=int), [3, 4_000_000_0]])
    assert (tokenfile.unpack(*tokenfile.pack(ids), len(ids)) == ids).all()


def test_token_counts_equal_the_tokenizers(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = load_tokenizer(read_definition(path))
    rows = tokencount.count_tokens(frame(spark, ODD), path).orderBy("doc_id").collect()
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    assert [r.n_tokens for r in rows] == counts
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert [r.over_limit for r in rows] == [n > 2048 for n in counts]
    with pytest.raises(ValueError):
        tokencount.count_tokens(frame(spark, ODD), os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_licence_phrases_and_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in it")
    texts = ["x MIT License, mit  license y", mit, "GNU Lesser General Public License", None, "",
             "mit", "license mit", f"{'so ' * 5000} Apache-License 2", "licensed under CC BY-NC 4.0"]
    found = [tuple(r) for r in licenses.scan_licenses(frame(spark, texts)).orderBy("doc_id")
             .select("n_base", "first_word", "last_word", "base_labels", "labels").collect()]
    assert found[0] == (2, 1, 3, "mit", "mit")
    assert found[1][:1] + found[1][3:] == (0, "", "mit")
    assert found[2][3] == "gpl"
    assert found[3] == found[4] == found[5] == found[6] == (0, None, None, "", "")
    assert found[7] == (1, 5000, 5000, "apache", "apache")
    assert found[8][4] == "cc-by-nc"


def test_languages_are_told_apart_on_held_out_text(spark):
    rng = random.Random(4)
    # Made-up languages: the same letters in other syllables.
    syllables = {"aa": ["the", "ing", "and", "er"], "bb": ["sch", "ein", "ung", "ich"],
                 "cc": ["que", "ment", "oui", "eau"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3)))
                        for _ in range(30))

    train = [(text(lang), lang) for lang in syllables for _ in range(40)] + [(None, "aa"), ("a", None)]
    model = langid.train(spark.createDataFrame(train, "text string, lang string"),
                         os.path.join(FOLDER, "piece_bpe_32k.model"))
    held = [(text(lang), lang) for lang in syllables for _ in range(20)]
    odd = [None, "", "12 ²!", "日本語" * 500, "e" * 5000]
    found = langid.identify(frame(spark, [t for t, _ in held] + odd), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:60]] == [lang for _, lang in held]
    assert [r.lang_pred for r in found[60:63]] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_without_labels_no_language_is_known(spark):
    docs = frame(spark, ["some words", None])
    model = langid.train(docs.withColumn("lang", F.lit(None).cast("string")),
                         os.path.join(FOLDER, "piece_bpe_32k.model"))
    found = langid.identify(docs, model, with_fit=True).orderBy("doc_id").collect()
    assert list(map(tuple, found)) == [(0, "und", 0.0, 0.0), (1, "und", 0.0, 0.0)]


def test_empty_tables_give_no_rows(spark):
    docs = frame(spark, []).withColumn("lang", F.lit("en"))
    model = langid.train(docs, os.path.join(FOLDER, "piece_bpe_32k.model"))
    out = scratch_path(spark, "no-tokens")
    tokenfile.write_tokens(docs, out, os.path.join(FOLDER, "byte_bpe_50k.json"))
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (langid.identify(docs, model), licenses.scan_licenses(docs),
                   tokencount.count_tokens(docs, os.path.join(FOLDER, "word_bpe_49k.json")),
                   tokenfile.read_tokens(spark, out), chat.digest_conversations(turns)):
        assert result.count() == 0


def test_words_of_known_tokens_are_counted_as_the_tokenizer_does():
    tokenizer = load_tokenizer(read_definition(os.path.join(FOLDER, "word_bpe_49k.json")))
    singles = tokencount.single_tokens(tokenizer)
    words = ["The", "word,", "(a", "it's", "End.", "why?!", "x--", "ÉTÉ", "a...", "'s", "The'", "ok</w>"]
    known = {w: tokencount.known_count(w, singles) for w in words}
    assert known["The"] == 1 and known["word,"] == known["End."] == 2
    assert all(n in (0, len(tokenizer.encode(w, add_special_tokens=False).ids))
               for w, n in known.items())


def test_all_cuts_of_a_word_are_summed():
    vocabulary = langid.read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    p = np.random.default_rng(1).random((len(vocabulary.hashes) + 1, 2))
    (_, lattice), = langid.lattices(["▁the"], vocabulary)
    pieces = {span: p[row[0]] for span, (_, row) in lattice.spans.items()}

    def cuts(start):
        return 1.0 if start == 4 else sum(pieces[start, end] * cuts(end)
                                          for end in range(start + 1, 5) if (start, end) in pieces)

    assert np.allclose(langid.forward(lattice, p)[-1][0], cuts(0))
    assert np.allclose(langid.backward(lattice, p)[0][0], cuts(0))


def test_chats_are_read_back_as_they_were(spark):
    # Made-up turns with control strings, repeats, and missing parts.
    turns = [(1, 1, "assistant", "<|end|> <\\|x <|"), (1, 0, "user", "hi"), (1, 2, "assistant", None),
             (1, 3, "assistant", "b<"), (1, 4, "us<|text|>er", "|>🙂"), (1, 5, "assistant", "🙂a"),
             (2, 0, None, "lonely"), (3, 0, "assistant", ""), (None, None, "user", "x"),
             (4, 0, "user", "twice"), (4, 0, "user", "twice")]
    rows = chat.digest_conversations(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    by_id: dict = {}
    for conv, turn, role, text in turns:
        by_id.setdefault(conv, []).append((turn, role or "", text or ""))
    for row in rows:
        own = sorted(by_id.pop(row.conv_id), key=lambda t: t[0] or 0)
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(own), sha("".join(f"{role}\n{t}\n" for _, role, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert not by_id


def test_small_sources_are_repeated_and_nothing_is_dropped(spark):
    docs = spark.createDataFrame(
        [(i, "w " * 20, "big" if i % 10 else None, 1) for i in range(3000)] + [(-1, None, "big", 1),
                                                                            (-2, "a", "tiny", 1)],
        "doc_id long, text string, source string, copy long")
    mixed = mixing.mix_sources(docs, entropy_share=0.9, max_repeats=2.5)
    assert mixed.select("doc_id").distinct().count() == docs.count()
    size = {r.source: (r.n, r.docs) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert size["big"][0] == size["big"][1]
    assert size[None][1] < size[None][0] <= 2.5 * size[None][1] + 1
    applied = mixing.apply_mix(docs, 0.9, 2.5)
    assert applied.columns == docs.columns and applied.count() == mixed.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_the_entropy(spark):
    shares = np.array([0.7, 0.2, 0.1])
    table = spark.createDataFrame([(float(s),) for s in shares], "share double")
    powers = shares ** mixing.mixing_exponent(table, 0.95, 100.0)
    weights = powers / powers.sum()
    assert abs(-(weights * np.log(weights)).sum() - 0.95 * np.log(3)) < 1e-4


def test_texts_of_no_known_language_are_dropped(spark):
    """Made-up word salad in two languages, short texts, and texts that neither explains."""
    rng = random.Random(4)
    words = {"en": "the house was in a small town and all the children played with their dog",
             "de": "das haus war in einer kleinen stadt und alle kinder spielten mit ihrem hund"}
    docs = [(" ".join(rng.choices(words[lang].split(), k=40)), lang) for lang in words
            for _ in range(40)]
    docs += [("in", None), ("house", None), ("The dog " + "x9kqzvwj" * 5 + " was small", None)]
    unknown = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)),
               "wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "12 !", None]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(docs + [(t, None) for t in unknown])]
    kept = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(docs)))
