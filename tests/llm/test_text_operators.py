"""Text operators against brute force or held-out rows. All texts are made up for the test."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubejoin.llm import jaccard_join, languages, licences, mixing, quality, search, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def some_words(draw, n, stems="abcdefgh"):
    return ["".join(draw.choices(stems, k=draw.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, shared passages, repeats, and odd rows."""
    draw, out = random.Random(11), [None, "", "  \n", "one", "two words", "One", "x " * 500]
    passage = some_words(draw, 60)
    for _ in range(40):
        words = some_words(draw, draw.randint(3, 300))
        out.append(" ".join(words))
        if draw.random() < 0.5:
            out += [" ".join(words)] * 3
            for _ in range(6):
                near = list(words)
                for i in draw.sample(range(len(near)), max(1, len(near) // draw.choice([30, 50, 100]))):
                    near[i] = "edited"
                out.append(" ".join(near).upper() if draw.random() < 0.3 else "\n".join(near))
        if draw.random() < 0.5:
            out.append(" ".join(words + passage))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 5}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def groups_by_brute_force(texts):
    """Size of each text's n-gram set, and the first text that links lead to."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [WORD.findall((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == groups_by_brute_force(texts)


def test_loose_families_and_shared_passages(spark, monkeypatch):
    """Copies around the least similarity, and different texts with one passage in common, which must not make all pairs."""
    draw, texts, compared = random.Random(12), [], []
    base, passage = some_words(draw, 240), some_words(draw, 60)
    for _ in range(120):
        words = list(base)
        for i in draw.sample(range(len(words)), draw.randint(1, 9)):
            words[i] = "".join(draw.choices("xyz", k=6))
        texts.append(" ".join(words))
    texts += [" ".join(passage + some_words(draw, 15)) for _ in range(300)]
    compare = jaccard_join._compared

    def counted(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(texts)
    assert sum(compared) < 20 * len(texts)


def test_repetition_equals_brute_force(docs, texts):
    for r in quality.rule_figures(docs).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(map(len, words))
    assert quality.rule_figures(docs.limit(0)).count() == 0


def test_long_texts_may_repeat_a_passage(spark):
    words = [f"w{i}" for i in range(5000)]
    rows = [(1, " ".join(words + words[:101])), (2, " ".join(words[:800] + ["again"] * 200))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.rule_figures(table).collect()} == {1: True, 2: False}
    assert [r.doc_id for r in quality.good_documents(table).collect()] == [1]


def test_short_phrases_said_in_turns(spark):
    """Repeats of five to seven words, which no window of eight sees. The texts are made up for the test."""
    plain, turns = [f"w{i}" for i in range(60)], ["buy it now from us", "we sell what you want here", "this is the best of all"]
    spam = " ".join(f"{phrase} {mark}{n}" for n, mark in enumerate("abcdefgh") for phrase in turns)
    rows = [(1, spam), (2, " ".join([*plain, turns[0], "x", turns[0]])), (3, " ".join(plain)), (4, None), (5, "")]
    figures = {r.doc_id: r for r in quality.rule_figures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (r.base_failed, r.kept) for i, r in figures.items()} == {1: (False, False), 2: (False, True), 3: (False, True), 4: (True, False), 5: (True, False)}
    words = spam.split()
    seen = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert figures[1].covered == len(covered) / len(words) and figures[2].covered == 10 / 71 and figures[4].covered == 0


def test_longest_repeats():
    draw = random.Random(2)
    for _ in range(30):
        words = np.array([draw.randint(0, 2) for _ in range(60)])
        offsets = np.array([0, 25, 25, 60])
        got = quality.repeated_runs(words, offsets, window=3)
        for a, b in zip(offsets, offsets[1:]):
            own = words[a:b].tolist()
            for i in range(len(own)):
                best = max([n for n in range(len(own) - i + 1) for j in range(len(own) - n + 1) if j != i and own[i : i + n] == own[j : j + n]], default=0)
                assert got[a + i] == (best if best >= 3 else 0)


def test_mix_meets_its_targets(docs):
    rows = mixing.taken_words(docs).collect()
    assert len(rows) == docs.count()
    total, taken, targets = sum(r["size"] for r in rows), collections.Counter(), {}
    for r in rows:
        key = (r.source_size, r.target)
        taken[key] += r.taken
        targets[key] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    assert all(abs(taken[k] - t) <= 0.5 + 1e-9 * t for k, t in targets.items())
    again = {tuple(r) for r in mixing.taken_words(docs).collect()}
    assert again == {tuple(r) for r in rows}


def test_small_sources_get_their_words(spark):
    rows = [(i, "word " * 400, "large") for i in range(50)] + [(100 + i, "word " * (i % 9 + 1), f"small{i % 40}") for i in range(80)]
    pieces = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=16).collect()
    taken, early, targets = collections.Counter(), collections.Counter(), {}
    for r in pieces:
        taken[r.source] += r.words
        early[r.source] += r.words * ((r.place or 0) < 0.5)
        targets[r.source] = r.target
    assert len(targets) == 41 and all(t > 0 and abs(taken[s] - t) <= 0.5 + 1e-9 * t for s, t in targets.items())
    assert abs(early["large"] / taken["large"] - 0.5) <= 1 / 8
    small = sum(n for s, n in early.items() if s != "large") / sum(n for s, n in taken.items() if s != "large")
    assert 0.35 < small < 0.65


def test_every_stretch_of_the_order_has_the_mix(spark):
    shares = {0: 0.5, 1: 0.3, 2: 0.15, 3: 0.05, 4: 1e-6}
    targets = spark.createDataFrame([(i, 1e7 * s, round(1e7 * s)) for i, s in shares.items()], "source_id long, target double, drawn long")
    rows = sorted((r.place, r.source_id, r.rank) for r in mixing.schedule(targets, 4096).collect())
    for start in range(0, 4096, 100):
        for length in (50, 400, 2000):
            stretch = collections.Counter(s for _, s, _ in rows[start : start + length])
            assert all(abs(stretch[i] - share * len(rows[start : start + length])) <= 4 for i, share in shares.items())
    for i in shares:  # each source's slots are numbered in order, and the least source has one
        assert [r for _, s, r in rows if s == i] == list(range(sum(s == i for _, s, _ in rows))) and any(s == i for _, s, _ in rows)


def test_drawn_documents_lie_in_the_order_of_the_mix(spark):
    rows = [(i, f"{i} " + "word " * (i % 7 + 3), "ab"[i % 3 == 0]) for i in range(600)]
    drawn = [r.source for r in mixing.draw_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    share = drawn.count("b") / len(drawn)
    assert all(abs(drawn[i : i + 100].count("b") - 100 * share) < 15 for i in range(0, len(drawn) - 100, 50))


def test_capped_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 100), (None, 5)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    level = (116 - 3) / (1 + 3 + 1)  # b stops at 3; a then wants 22.6, c 67.8, the null source 22.6 and stops at 15
    assert targets["b"] == 3 and targets[None] == 15 and level > 15
    assert targets["a"] == pytest.approx((116 - 18) / 4) and targets["c"] == pytest.approx(3 * (116 - 18) / 4)


def test_shards(docs):
    tree = sharding.regular_tree(40)
    found = sharding.shard_documents(docs.unionByName(docs), tree, sharding.with_region(tree, 40)).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert len(found) == 2 * docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_weight_moves_rows_only_around_its_subtree(spark):
    tree = {"north": {"r1": {0: 1.0, 1: 1.0}, "r2": {2: 2.0}}, "south": {"r3": {3: 1.0, 4: 3.0}}}
    heavier = {**tree, "north": {"r1": {0: 1.0, 1: 2.0}, "r2": {2: 2.0}}}
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).collect()
    count = collections.Counter(r.a for r in rows)
    assert all(abs(count[s] - 20_000 * w / 8) < 300 for s, w in {0: 1, 1: 1, 2: 2, 3: 1, 4: 3}.items())
    assert not any(r.a != r.b and r.b in (3, 4) for r in rows)


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-9, 9, (300, 7))
    vectors[40:120] = vectors[40]  # many copies of one vector, so ties matter
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for k in (3, 400):
        found = collections.defaultdict(list)
        for r in search.top_k(table, table.where("vec_id % 20 = 0"), k, block=64).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r.vec_id, r.score))
        for q in range(0, 300, 20):
            scores = sorted(((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q))[:k]
            assert found[q] == [(i, -s) for s, i in scores]
    assert search.top_k(table.limit(0), table.limit(0), 3).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])]
    found = search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [32, -1])]


def test_language_of_held_out_texts(spark):
    draw = random.Random(5)
    stems = {"aa": "abcdef", "bb": "uvwxyz", "cc": "klmnop"}
    rows = [(i, " ".join(some_words(draw, 40, stems[l])), l) for i in range(150) for l in [draw.choice(list(stems))]]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify(table, languages.learn(table.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == l for i, _, l in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert {r.lang_pred for r in languages.identify(table, languages.learn(table.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(6)
    rows = []
    for i in range(900):
        words, toxic = some_words(draw, 50), int(i % 4 == 0)
        if toxic:
            words[10:12] = ["you", draw.choice(["madeupslur", "otherslur"])]
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    model = toxicity.learn(table.where("doc_id < 700"), labels.where("doc_id < 700"))
    scores = {r.row: r.score for r in model.score(table.select(F.col("doc_id").alias("row"), "text")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 902
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in rows[700:]]) > 0.95
    flat = toxicity.learn(table, labels.where("toxic = 0"))
    assert {r.score for r in flat.score(table.select(F.col("doc_id").alias("row"), "text")).collect()} == {0.0}


def test_toxicity_scores_are_shares(spark):
    """Where seven of ten texts with a word are toxic, such texts score about 0.7. The texts are made up for the test."""
    draw, rows = random.Random(8), []
    for i in range(3000):
        words, marked = some_words(draw, 30), i % 3 == 0
        if marked:
            words[10:12] = ["you", "madeupslur"]
        rows.append((i, " ".join(words), int(marked and draw.random() < 0.7), marked))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, marked boolean")
    model = toxicity.learn(table.where("doc_id < 2400"), table.where("doc_id < 2400"))
    held_out = table.where("doc_id >= 2400").select(F.struct("marked").alias("row"), "text")
    scores = {r.marked: r.score for r in model.score(held_out).groupBy("row.marked").agg(F.avg("score").alias("score")).collect()}
    assert abs(scores[True] - 0.7) < 0.1 and scores[False] < 0.05


def test_licences(spark):
    mit = "\n\n".join(licences.SENTENCES[i][0] for i in ("mit-name", "mit-grant", "mit-condition", "as-is")).replace(" the ", "\nthe ")
    rows = [(1, mit), (2, "Text\nReleased under the MIT License."), (3, "no licence"), (4, None), (5, licences.SENTENCES["bsd-source"][0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(table).collect()} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: []}


def test_licences_in_comments_and_with_names(spark):
    mit = [licences.SENTENCES[i][0] for i in ("mit-name", "mit-grant", "mit-condition", "as-is")]
    bsd = [licences.SENTENCES[i][0] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    gnu = "This {} is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; {}."
    later = "either version {} of the License, or (at your option) any later version"
    cases = {
        "# Copyright 2020 The Foo Authors\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.": "Apache-2.0",
        "/*\n * " + "\n *\n * ".join(mit).replace(" to ", "\n * to ") + "\n */": "MIT",
        "\n".join(f" * {x}" for x in bsd).replace("...", "Google Inc."): "BSD-3-Clause",
        "\n".join(bsd[:3]): "BSD-2-Clause",
        gnu.format("program", "General", later.format(2)): "GPL-2.0-or-later",
        gnu.format("program", "General", "version 2"): "GPL-2.0-only",
        gnu.format("library", "Lesser General", later.format(2.1)): "LGPL-2.1-or-later",
        gnu.format("program", "Affero General", later.format(3)): "AGPL-3.0-or-later",
        "Licensed under the GNU General Public License v3.0 or later": "GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "MPL-2.0",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This text is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "All rights reserved.\n\n" + "\n".join(bsd).replace("...", "Foo"): "BSD-3-Clause",
        "\n\n".join([mit[1], "All rights reserved.", *mit[2:]]): "MIT",
        "Some text. All rights reserved.": "all-rights-reserved",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": "Apache-2.0",
        licences.SENTENCES["isc-grant"][1]: "ISC",
        "This file is not licensed under the MIT License.": None,
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(table).collect()}
    assert found == {i: [name] if name else [] for i, name in enumerate(cases.values())}


def test_filters_pass_any_column_on(spark):
    """Columns may have any name, and of rows equal in id and text the same one stays each time."""
    names = ["_key", "_copy", "_times", "_row", "place"]
    rows = [(i // 2, f"some text number {i // 2} " * (i // 2 % 5 + 1), "s", *[f"{n}{i}" for n in names]) for i in range(40)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for keep in (jaccard_join.one_of_each_group, mixing.draw_documents):
        found = {tuple(r) for r in keep(table).collect()}
        assert found and found <= set(rows)
        assert found == {tuple(r) for r in keep(table.repartition(5, "place")).collect()}


def test_filters_keep_all_columns(docs):
    for kept in (quality.good_documents(docs), jaccard_join.one_of_each_group(docs), mixing.draw_documents(docs)):
        assert kept.columns == docs.columns and 0 < kept.count() < 2 * docs.count()
