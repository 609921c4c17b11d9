"""Text operators against brute-force versions, on small made-up rows that include odd ones."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from auditlens.llm import byte_bpe, decontaminate, fingerprints, language, licenses, passages, simhash, suffix_tree

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    long = made_up_text(rng, 300)
    near = long.split()
    near[150] = "changed"
    return [long, long, " ".join(near), None, "", " \n\t ", "one", "É deux", "the MIT License", "x" * 5000 + " end", "a a a a a a a a",
            made_up_text(rng, 40) + "\r\n" + made_up_text(rng, 9), *(made_up_text(rng, rng.randint(1, 80)) for _ in range(20))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The column `id` and the repeated `words` clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, id string, words long")


def test_simhash_groups_equal_brute_force(spark, documents, texts):
    def fingerprint(text):
        words = SPACED.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copy_report(documents).collect()}
    assert found == {i: (format(p, "016x"), c) for i, (p, c) in enumerate(zip(prints, component))}


def test_benchmark_passages_equal_brute_force(spark, documents, texts):
    first = texts[0].split()
    items = [(1, " ".join(first[20:45])), (2, "MIT, license"), (3, None), (4, "..."), (None, texts[0]), (5, " ".join(first[40:52]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        for i in range(max(1, len(words) - 9)):
            if words and item is not None:
                windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, held = ALPHANUMERIC.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= names
        expected[i] = (len(words), sorted(hit), sorted(held))
    assert any(hit for _, hit, _ in expected.values())
    for block in (1000, 4):  # one block of windows, and several
        found = decontaminate.find_passages(documents, benchmark, block_windows=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"]) for r in found} == expected
    clean = decontaminate.contamination_report(documents, benchmark.where("false"))
    assert clean.where("contaminated").count() == 0 and clean.count() == len(texts)


def test_tokens_equal_tiktoken_and_decode_exactly(documents, texts):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    other = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(documents)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert found == {i: other.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_tokens(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(documents, with_decoded=True).exceptAll(encoded.join(byte_bpe.decode_tokens(encoded).select("doc_id", "decoded"), "doc_id")).isEmpty()
    rng = random.Random(1)
    parts = ["a", "th", " ", "  ", "\n", "\t", "'s", "é", "1", "²", "!", "中", " ", "\x1c", "\x85", "😀", "\r\n", "A", "\x00", "tion"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    codec = byte_bpe.Codec(ranks)
    assert [np.frombuffer(x, "<u4").tolist() for x in codec.encode(mixed)] == [other.encode_ordinary(t) for t in mixed]


def test_unigram_scores_equal_brute_force_and_tree_is_a_distribution(documents, texts):
    found = {r["doc_id"]: r for r in suffix_tree.held_out_scores(documents).collect()}
    tokens = [[*SPACED.findall(lower(t)), "\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert found[i]["score"] < 0
    tree = suffix_tree.fit_suffix_tree(suffix_tree.corpus_counts(documents))
    weights = np.bincount(tree.kinds, minlength=tree.scores.shape[1])
    assert np.allclose((10.0 ** tree.scores * weights).sum(axis=1), 1, atol=1e-3)


def test_suffix_tree_equals_brute_force_and_grows(spark):
    rng = random.Random(8)
    vocabulary = made_up_text(rng, 80).split()  # letters must depend on those before them, or there is nothing to learn
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    depth, support, least = 3, 0.2, 0.01
    lines = [b"\n" * depth + text.encode() + b" \n" for text in texts]
    total = sum(len(line) - depth for line in lines)
    after = {}
    for line in lines:
        for i in range(depth, len(line)):
            for k in range(depth + 1):
                after.setdefault(line[i - k:i], Counter())[line[i]] += 1
    root = after[b""]
    kept = {b"": {x: (root[x] + 0.5) / (total + 128) for x in range(256)}}

    def longest(context):
        return next(kept[context[k:]] for k in range(len(context) + 1) if context[k:] in kept)

    for context in sorted(after, key=len):
        n, suffix = after[context], longest(context[1:])
        size = sum(n.values())
        if context and size >= support * total ** 0.5 and sum(c / size * math.log(c / size / suffix[x]) for x, c in n.items()) >= least:
            kept[context] = {x: (n[x] + suffix_tree.SMOOTHING * suffix[x]) / (size + suffix_tree.SMOOTHING) for x in range(256)}
    tree = suffix_tree.fit_suffix_tree(suffix_tree.corpus_counts(documents, depth=depth), depth, support, least)
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(documents, tree).collect()}
    for i, line in enumerate(lines):
        assert found[i] == pytest.approx(sum(math.log10(longest(line[k - depth:k])[line[k]]) for k in range(depth, len(line))), rel=1e-4)
    smaller = suffix_tree.fit_suffix_tree(suffix_tree.corpus_counts(documents.where("doc_id < 4"), depth=depth), depth, support, least)
    assert len(smaller.scores) < len(tree.scores)


def test_suffix_tree_is_built_in_little_memory_without_arrow_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    runs = session.range(200_000).selectExpr("tinyint(0) AS kind", "97 + id % 20 + shiftleft(97 + int(id / 20) % 10000, 8) AS key", "1 + id % 7 AS n")
    tracemalloc.start()
    try:
        tree = suffix_tree.fit_suffix_tree(runs, depth=2, support=0.0, min_divergence=10.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(tree.scores) == 1
    assert peak < 100 * 200_000


def test_languages_are_told_apart_on_held_out_documents(spark):
    rng = random.Random(2)
    letters = {"p": "aeioultr", "q": "abkzwyxg"}
    rows = [(i, made_up_text(rng, 30, letters[lang]), lang) for i in range(120) for lang in [rng.choice("pq")]]
    odd = [(1000, None, "p"), (1001, "", None), (1002, "12 .. 34", "q"), (1003, "😀", None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.held_out_languages(documents).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if found[i]["held_out"])
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i, *_ in odd)
    nothing = language.predict_language(documents, language.learn_languages(documents.where("false")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_piece_probabilities_sum_over_all_segmentations():
    words = language.find_words(language.pa.array(["abab ba"]), language.ALPHANUMERIC)
    tokens = [b" ", b"a", b"b", b"ab", b" a", b"ba"]
    ends = np.cumsum([len(t) for t in tokens])
    hashes = language.range_hashes(language.prefix_hashes(np.frombuffer(b"".join(tokens), np.uint8)), ends - [len(t) for t in tokens], ends)
    vocabulary, order = np.sort(hashes), np.argsort(hashes)
    share = np.array([0.1, 0.2, 0.3, 0.15, 0.05, 0.2])

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(t):]) for t, p in zip(tokens, share) if word.startswith(t))

    logs = language._log_probabilities(language._parts(words, np.arange(2), vocabulary), np.append(share[order], 0)[:, None])
    assert np.allclose(np.exp(logs[:, 0]), [total(b" abab"), total(b" ba")])


def test_base_phrases_and_suppressed_licenses(spark):
    texts = ["Under the MIT License; mit-license", "released under the Apache License, version 2.0", "SPDX-License-Identifier: MPL-2.0", None, "", "GNU general public  license", "permit license"]
    rows = {r["doc_id"]: r for r in licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for _, r in sorted(rows.items())] == [
        (6, 2, 2, 4, "mit"), (8, 1, 3, 3, "apache"), (6, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""), (4, 1, 1, 1, "gpl"), (2, 0, None, None, "")]
    assert rows[2]["labels"] == "mpl-2.0" and all(0 <= r["score"] <= 1 for r in rows.values())


def test_licenses_are_found_by_the_wording_of_their_texts(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
        "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",
        "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "apache-2.0": "The code is available under Apache 2.0.", "mit ": "An MIT-licensed tool", "cc-by-sa": "Photo: CC BY-SA 4.0", "cc0-1.0": "Data: CC0",
        "": "He gave permission to use the source; by the way, no warranty is available under Python 3. All rights reserved.",
    }
    found = licenses.license_report(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {label: label.strip() for label in texts}


def test_sample_collisions_estimate_weighted_similarity(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    a, b = (rng.choices(words, k=200) for _ in range(2))
    x, y = Counter(a), Counter(b)
    rows = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(reversed(a))), (4, None), (5, " ")], "doc_id long, text string")
    found = {r["doc_id"]: r["samples"] for r in fingerprints.fingerprint_documents(rows, samples=512).collect()}
    share = np.mean(np.array(found[1]) == np.array(found[2]))
    assert share == pytest.approx(sum((x & y).values()) / sum((x | y).values()), abs=0.08)
    assert found[1] == found[3] and found[4] == found[5] == [0] * 512


def test_repeated_passages_are_cut_and_clean_texts_stay(spark):
    rng = random.Random(5)
    passage, line = made_up_text(rng, 70), made_up_text(rng, 60).split()
    edited = [*line[:30], "other", *line[31:]]
    rows = [(1, f"{made_up_text(rng, 90)} {passage} {made_up_text(rng, 80)}"), (2, f"{made_up_text(rng, 50)} {passage} {made_up_text(rng, 30)}"),
            (3, made_up_text(rng, 200)), (4, None), (5, ""), (6, f"{made_up_text(rng, 30)}\n{' '.join(line)}\n{made_up_text(rng, 40)}"),
            (7, f"{made_up_text(rng, 35)}\n{' '.join(edited)}\n{made_up_text(rng, 45)}"), (8, "short line"), (9, "short line")]
    rows.append((10, rows[2][1]))
    documents = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, gaps string")
    found = passages.repeated_passages(documents)
    assert {(r["doc_id"], r["kept_id"]) for r in found.collect()} == {(2, 1), (7, 6), (10, 3)}
    kept = {r["doc_id"]: r["text"] for r in passages.remove_passages(documents, found).collect()}
    assert kept.keys() == set(range(1, 10)) and all(kept[i] == t for i, t in rows if i not in (2, 7, 10))
    assert len(kept[2].split()) < 110 and len(kept[7].split()) == 80
    assert passages.repeated_passages(documents.where("false")).count() == 0


def test_edited_passages_within_long_lines_are_cut_whole(spark):
    rng = random.Random(8)
    rows, places = [], {}
    for i in range(100):  # every second passage has one changed word in the middle
        passage, before = made_up_text(rng, 60).split(), rng.randint(20, 90)
        edited = [*passage[:30], "other", *passage[31:]] if i % 2 else passage
        rows += [(i, f"{made_up_text(rng, 70)} {' '.join(passage)} {made_up_text(rng, 50)}"),
                 (1000 + i, f"{made_up_text(rng, before)} {' '.join(edited)} {made_up_text(rng, 40)}")]
        places[1000 + i] = (before, 60, i)
    rows.append((5000, " ".join(["again and"] * 200)))
    found = {r["doc_id"]: (r["first_word"], r["n_words"], r["kept_id"]) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found.pop(5000, None)
    assert found.keys() <= places.keys()
    assert sum(found.get(i) == place for i, place in places.items()) >= 97


def test_near_copies_within_a_large_family_of_forms_are_linked(spark):
    rng = random.Random(6)
    form, rows = made_up_text(rng, 60).split(), []
    for i in range(400):  # forms differ in two words, which leaves them less similar than asked for; each has one near copy
        filled = [*form[:15], f"name{i}", *form[16:40], f"town{i}", *form[41:]]
        rows += [(2 * i, " ".join(filled)), (2 * i + 1, " ".join([*filled[:-1], "end"]))]
    documents = spark.createDataFrame(rows, "id long, text string")
    units = passages.text_units(documents).where("bands is not null").cache()
    place = {r["content"]: r["id"] for r in units.collect()}
    links = {frozenset((place[r["a"]], place[r["b"]])) for r in passages.similar_paragraphs(documents, units).collect()}
    assert links <= {frozenset((2 * i, 2 * i + 1)) for i in range(400)}
    assert len(links) >= passages.RECALL * 400


def test_similar_paragraphs_are_linked_in_groups_of_any_size(spark):
    """Paragraphs made of the same twenty sentences, so that over 32 of them hold each shingle."""
    rng = random.Random(9)
    sentences, pause = [made_up_text(rng, 12) for _ in range(20)], "and so it goes on"
    chosen = []
    for _ in range(150):  # each has a near copy with one other sentence
        some = rng.sample(range(20), 11)
        chosen += [set(some[:10]), set(some[1:])]
    rows = [(i, pause + " " + " ".join(f"{sentences[k]} {pause}" for k in sorted(some))) for i, some in enumerate(chosen)]
    documents = spark.createDataFrame(rows, "id long, text string")
    units = passages.text_units(documents).where("bands is not null").cache()
    place = {r["content"]: r["id"] for r in units.collect()}
    links = {(place[r["a"]], place[r["b"]]) for r in passages.similar_paragraphs(documents, units).collect()}

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + passages.SHINGLE_WORDS]) for i in range(len(words) - passages.SHINGLE_WORDS + 1)}

    sets = {i: shingles(text) for i, text in rows if i in place.values()}
    want = {(i, j) for i in sets for j in sets if i < j and len(sets[i] & sets[j]) >= passages.SIMILARITY * len(sets[i] | sets[j])}

    def groups(pairs):
        group = {i: i for i in sets}
        for i, j in pairs:
            old, new = group[i], group[j]
            group = {k: new if g == old else g for k, g in group.items()}
        return {frozenset(k for k in sets if group[k] == g) for g in group.values()}

    assert len(want) >= 140 and {tuple(sorted(pair)) for pair in links} <= want
    assert groups(links) == groups(want)


def test_pipeline_runs_over_the_smallest_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given, tokens = spark.read.parquet(f"{folder}/documents.parquet"), corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"]
    assert 0.8 * given.count() < tokens.count() < given.count()


def test_documents_without_any_language_label_stay(spark):
    import corpus_pipeline

    texts = ["plain words", "É", "中文", None, "", "12 .. 34", "😀"]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()} == {0, 1, 2}


def test_a_text_of_30_mb_is_encoded_and_decoded():
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.default_ranks()))
    rng = random.Random(8)
    texts = ["short", made_up_text(rng, 2_000) * 3_000, "", "end"]
    assert len(texts[1]) > 30_000_000
    ids = codec.encode(texts)
    assert len(ids[1]) > 4 * 5_000_000
    assert codec.decode(ids) == [t.encode() for t in texts]
