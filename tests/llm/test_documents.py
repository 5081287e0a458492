"""Corpus operators on documents against brute-force versions, over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlake.llm import exact_dedup, language, licenses, mixing, near_dedup, packing, quality, substring_dedup
from portlake.llm.queries import tokenizer_file
from portlake.llm.shingles import shingle_weights, word_hashes

COLUMNS = "doc_id long, text string, lang string, source string, start string, row long, key string"
WORD = r"[^\x20\x09-\x0d]+"


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    """Random words, made up for the tests; later texts copy or edit earlier ones."""
    pick, texts = random.Random(seed), []
    for i in range(count):
        words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(pick.randint(1, 400))]
        if i % 5 == 3:
            words = texts[i // 2].split()
        if i % 5 == 4:
            words = texts[i // 2].split()
            words[len(words) // 2] = "edited"
        texts.append((" \n" if i % 5 == 3 else " ").join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " \t\n", "the", "<|endoftext|> ünï 中文", "a" * 5000, "x y z " * 300]
    return list(enumerate(made_up_texts(60) + odd))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names clash with those the operators add."""
    data = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 9 == 0 else f"s{i % 4}", "x", i, "k") for i, t in rows]
    return spark.createDataFrame(data, COLUMNS).repartition(5)


def test_pieces_join_to_the_tokens(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    tokens = defaultdict(dict)
    for p in pieces:
        assert p.length <= 64 and p.length & (p.length - 1) == 0 and 1 << p.bucket == p.length
        tokens[p.doc_id][p.start] = np.frombuffer(p.tokens, "<u4").tolist()
    for i, text in rows:
        assert [x for start in sorted(tokens[i]) for x in tokens[i][start]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_100_000 + "b"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_file()).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == [*Tokenizer.from_file(tokenizer_file()).encode(text).ids, 0]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: F.crc32(content) % 7], ids=["sha256", "colliding digest"])
def test_exact_copies(docs, rows, digest):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    found = exact_dedup.exact_copies(docs, digest, files_per_batch=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_of_repeated_rows_stays(docs, rows):
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0d]", "", t or "") for _, t in rows})


def test_near_copies(docs, rows):
    words = {i: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for i, t in rows}
    shingles = {i: Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) for i, w in words.items() if w}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in shingles:
        for b in shingles:
            both = (shingles[a] & shingles[b]).total()
            if a < b and both >= 0.8 * (shingles[a].total() + shingles[b].total() - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_dedup.near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: find(i) for i, _ in rows}
    assert sum(r.kept for r in found) == len({find(i) for i, _ in rows})


def test_shingle_weights_count_every_run():
    import pyarrow as pa

    texts, _, counts = shingle_weights(*word_hashes(pa.array(["a b c a b c a b", None, "one two", ""])), 3)
    assert sorted(counts[texts == 0]) == [2, 2, 2] and list(texts[3:]) == [2]


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_passages(spark, length):
    pick = random.Random(3)
    rows = [(i, "".join(pick.choice("abé") for _ in range(pick.choice([0, 20, 99, 100, 101, 300]))) * pick.choice([1, 1, 2, 3])) for i in range(50)]
    rows += [(i + 100, t) for i, t in rows[:20]] + [(200, None), (201, "a" * 500), (202, "a" * 130)]
    seen, expected = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                covered[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        expected[i] = ([m.span() for m in re.finditer(b"\1+", bytes(covered))], bytes(x for x, c in zip(data, covered, strict=True) if not c))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), length).collect()
    assert {r.doc_id: ([(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found} == expected


def test_mix_meets_its_targets(docs, rows):
    mix = mixing.mix_sources(docs, block=8, shard_words=500)
    found = mix.collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len(re.findall(WORD, t or "")) for i, t in rows}
    taken, targets = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - targets[s]) <= 24 for s in targets)
    assert sorted(mix.collect()) == sorted(found)
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count())).first()[0] == sum(taken.values())


def test_targets_stop_at_three_times_the_source(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1)).collect()}
    # a and the null source (weight 5 each) stop at 30 and 270; b and c share the other 1300 by 2 and 1.
    assert found == pytest.approx({"a": 30, None: 270, "b": 1300 * 2 / 3, "c": 1300 / 3})


def test_apportionment_takes_the_highest_quotients(spark):
    claims = [("a", 53.0), ("b", 24.0), ("c", 23.0)]
    found = mixing.apportion(spark.createDataFrame(claims, "name string, claim double"), F.lit(7).cast("long")).collect()
    assert {r.name: r.seats for r in found} == {"a": 3, "b": 2, "c": 2}


def test_quality_counts(docs, rows):
    judged = quality.judge_quality(docs, {})
    for r in judged.collect():
        text = dict(rows)[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and r.kept == (not r.base_failed)


def test_quality_tells_prose_from_junk(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality.judge_quality(docs, quality.language_references(docs)).join(labels, "doc_id").filter("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.4


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_language_model(docs.filter(~language.held_out()))
    found = language.identify_language(docs.filter(language.held_out()), model)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify_language(odd, model).collect()} == {("und", 0.0)}


def test_no_labels_no_language(docs):
    assert language.fit_language_model(docs.filter("lang = 'none'")) is None
    assert language.identify_language(docs, None).filter("lang_pred != 'und'").isEmpty()


def test_license_notices(spark):
    texts = [
        "Intro\nThis file is licensed under the Apache License, Version 2.0 (see below)",
        "licensed under the Apache License, Version 1.1.",
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        "Driving licences are issued here with permission of the mayor.",
        None,
    ]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(0, 1, "Apache-2.0"), (2, 0, "MIT"), (2, 1, "CC-BY-NC-4.0")}
    assert all(texts[r.doc_id].split("\n")[r.line][r.start : r.end] == r.quote for r in found)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""


@pytest.mark.parametrize("text, expected", [
    (MIT, ["MIT"]), ("/*\n * " + GPL.format("").replace("\n", "\n * ") + "\n */", ["GPL-2.0"]), ("dnl " + BSD.replace("\n", "\ndnl "), ["BSD-3-Clause"]), (GPL.format("Lesser "), []),
    ("Released under the MIT License.\nErerti theresin re onerat oreation thatretionerea for", ["MIT"]),
    ("Released under the MIT License. Licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]), (f"{MIT}\n{MIT}\n{BSD}", ["MIT", "MIT", "BSD-3-Clause"]),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]), ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]), ("# SPDX-License-Identifier: Zlib", []),
    ("MIT License\n\nCopyright (c) 2020 Somebody\n", ["MIT"]), ("Is the MIT License better than the ISC License?", []),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble", ["GPL-3.0"]),
    ("This tool is licensed under the GPLv3.", ["GPL-3.0"]), ("This tool is licensed under the GPLv2 or later", ["GPL-2.0"]),
    ("This file is not licensed under the MIT License.", []), ("It isn't released under the\nMIT License.", []), ("It is not a toy. Licensed under the MIT License.", ["MIT"]),
    (f"{'x' * 300_000} Released under the MIT License. {'y' * 300_000}", ["MIT"]),
], ids=[
    "wrapped", "commented", "word marks", "another licence", "short notice before other words", "two in a line", "neighbours",
    "tag", "tag with ending", "unknown tag", "title", "prose", "title over two lines", "short name", "short name or later", "denied", "denied over two lines", "not denied", "very long words",
])
def test_notices_wrap_and_stand_together(text, expected):
    assert [q.license for q in licenses.NoticeMatcher(licenses.NOTICES, 0.2).quotes(text)] == expected


def test_every_notice_is_found_in_a_long_line():
    matcher, filler = licenses.NoticeMatcher(licenses.NOTICES, 0.2), " ".join(made_up_texts(40))
    assert len(filler) > 20_000
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            assert [q.license for q in matcher.quotes(f"{filler} {notice} {filler}".replace("\n", ""))] == [name]


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack_documents(d, tokenizer_file()), exact_dedup.exact_copies, exact_dedup.drop_exact_copies, near_dedup.near_copies, substring_dedup.repeated_passages,
    mixing.mix_sources, licenses.license_notices, lambda d: quality.judge_quality(d, quality.language_references(d)),
], ids=["pack", "exact", "drop exact", "near", "passages", "mix", "licenses", "quality"])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


@pytest.mark.parametrize("operator, per_row", [
    (exact_dedup.exact_copies, True), (near_dedup.near_copies, True), (substring_dedup.repeated_passages, True), (mixing.mix_sources, True), (lambda d: packing.pack_documents(d, tokenizer_file()), False),
], ids=["exact", "near", "passages", "mix", "pack"])
def test_null_and_repeated_keys(spark, operator, per_row):
    text = "some words that are repeated here " * 5
    data = [(None, text, None), (None, None, "a"), (1, text, "a"), (1, text, "a"), (1, "another text", None), (2, "", "b")]
    found = operator(spark.createDataFrame(data, "doc_id long, text string, source string"))
    assert found.count() == len(data) if per_row else found.count() >= len(data)


@pytest.mark.parametrize("most", [near_dedup.GROUP_SHINGLES, 700], ids=["whole bands", "split bands"])
def test_large_family_around_the_threshold(spark, most):
    """Made-up copies of one text with random words changed: many pairs lie just below a similarity of 0.8, many just above."""
    pick, base = random.Random(9), [f"w{i}" for i in range(150)]
    texts = [" ".join(pick.choice("xyz") + str(pick.randrange(999)) if pick.random() < 0.018 else w for w in base) for _ in range(120)]
    shingles = [Counter(tuple(t.split()[j : j + 5]) for j in range(146)) for t in texts]
    alike = [[(both := (a & b).total()) >= 0.8 * (292 - both) for b in shingles] for a in shingles]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, linked in enumerate(row) if linked) for row in alike]
    assert 0.2 < sum(map(sum, alike)) / len(texts) ** 2 < 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_dedup.near_copies(docs, most=most).collect()} == dict(enumerate(root))


def test_parts_of_a_band_all_meet(spark):
    """However a band is split, any two texts of different classes share a place."""
    keys = [f"{i:02}".encode() for i in range(40)]
    shared = spark.createDataFrame([(k, 10, 5) for k in keys], "text_key binary, size long, band long")
    classes = spark.createDataFrame([(k, keys[0]) for k in keys[:25]], "node binary, root binary")
    places = defaultdict(set)
    for r in near_dedup.remaining_places(shared, classes, most=60).collect():
        places[r.place].add(r.text_key)
    assert len(places) > 5
    for a in keys:
        for b in keys[25:]:
            assert a == b or any({a, b} <= texts for texts in places.values())


def test_one_text_of_each_class_stays(spark):
    """Rows that share a doc_id, or have none, are told apart by their texts."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, "another text altogether"), (2, long + " more"), (None, long + " less"), (None, "alone"), (3, None)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_longest_of_equal_texts_stays_under_a_shared_id(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "ab"), (2, "a   b c"), (2, "abc")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept)) == [(1, "a  b"), (2, "a   b c")]
