"""Collocations against brute force, and quotient filters against plain counting. All texts are made up for the test."""

import collections
import random
import re

import numpy as np

from tubejoin.llm import collocations, quotient_filter


def brute_force(texts, least, most):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        triples = [p for p, c in f.items() if len(p) == 3 and c >= least]
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and any(p in (t[:2], t[1:]) and 100 * f[t] >= 50 * a for t in triples)):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, l, rr, n, -s) for r, (s, a, p, l, rr) in enumerate(sorted(found)[:most], 1)]
    return out


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_ENTRIES", 500)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    draw = random.Random(9)
    stock = ["the", "The", "of", "new", "york", "city", "état", "日本", "a-b", "x\x00", "#", "ﬁn", "zed"]
    texts = [(None, "en"), ("", "en"), (" \t\n.", "fr"), ("only once", "de")]
    for i in range(300):
        words = draw.choices(stock, k=draw.randint(1, 60))
        if draw.random() < 0.6:
            words[3:3] = ["New", "York", "city"]
        text = "".join(w + draw.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ";", "\r\n"]) for w in words)
        texts.append((text, draw.choice(["en", "en", "en", "fr", None, "und"])))
    docs = spark.createDataFrame([(t, lang, i, 0) for i, (t, lang) in enumerate(texts)], "text string, lang string, doc_id long, n int")
    for most in (2000, 7):
        found = collocations.mine_collocations(docs, least=10, most=most).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(texts, 10, most))
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    cases = [(10**12 - 1, 10**12 + 7, 10**13 + 3), (3, 3, 3), (10**14, 10**14, 10**14 + 1)]
    table = spark.createDataFrame(cases, "a long, l long, r long").select("a", "l", "r", collocations._ratio("a", F.col("l"), F.col("r")).alias("score"))
    assert all(x.score == 10**6 * x.a * x.a // (x.l * x.r) for x in table.collect())


def test_filters_count_and_merge_without_loss():
    draw = np.random.default_rng(5)
    total, parts = collections.Counter(), []
    for _ in range(5):
        keys = draw.integers(1, [2**32, 9, 4], (4000, 3)) % [[7, 2**32, 2**32]]
        keys[:600] = keys[0]  # more than a short count holds
        total.update(map(tuple, keys.tolist()))
        own = quotient_filter.counted(*quotient_filter.split_keys(*keys.T))
        parts.append(quotient_filter.from_bytes(quotient_filter.to_bytes(*own)))
        assert all((a == b).all() for a, b in zip(own, parts[-1]))
    quotient, remainder, count = quotient_filter.counted(*map(np.concatenate, zip(*parts)))
    assert dict(zip(zip(*(k.tolist() for k in quotient_filter.join_keys(quotient, remainder))), count.tolist())) == total
    none = quotient_filter.counted(*quotient_filter.split_keys(*np.zeros((3, 0), np.int64)))
    assert all(len(x) == 0 for x in quotient_filter.from_bytes(quotient_filter.to_bytes(*none)))
