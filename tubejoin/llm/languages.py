"""Language identification by error-correcting output codes.

Each language has a codeword; one linear classifier per code bit predicts the
bit from hashed byte trigrams. A text gets the language whose codeword is
nearest to the predicted bits, each bit counted by its loss and by how well its
classifier did in training. Near ties are flagged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.llm.batches import pieces, texts

FEATURES = 4096
SAMPLE = 2000
UNKNOWN = "und"
AMBIGUOUS = 0.2
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def trigram_features(strings: pa.LargeStringArray) -> np.ndarray:
    """Square roots of the shares of each hashed byte trigram in each text, as one row per text."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    out = np.zeros((len(strings), FEATURES), np.float32)
    if data is None or not len(strings):
        return out
    b = _LOWER[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    code = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        if stop - start > 2:
            out[i] = np.sqrt(np.bincount(code[start : stop - 2], minlength=FEATURES) / (stop - start - 2))
    return out


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per class. Up to 6 classes: every way to split them in two; beyond: random splits, half and half."""
    if n <= 6:
        columns = [(1, *c) for c in itertools.product((1, -1), repeat=n - 1) if -1 in c]
        return np.array(columns, float).T.reshape(n, -1)
    bits = int(15 * np.log2(n))
    return np.array([np.random.default_rng(i).permutation(np.resize((1, -1), n)) for i in range(bits)], float).T


def fit(features: np.ndarray, labels: list[str], ridge: float = 0.02) -> dict:
    """Weights of the bit classifiers, by ridge regression on the bits; each class counts alike, however many rows it has."""
    classes = sorted(set(labels))
    codes = codewords(len(classes))
    index = np.searchsorted(classes, labels)
    share = 1 / np.bincount(index)[index]
    root = np.sqrt(share / share.mean())[:, None]
    x = np.hstack([features, np.ones((len(features), 1))]) * root
    inner = np.linalg.solve(x @ x.T + ridge * np.eye(len(x)), codes[index] * root)
    weights = x.T @ inner
    right = np.mean(np.sign(x @ weights) == codes[index], axis=0)
    return {"classes": classes, "codes": codes, "weights": weights.astype(np.float32), "trust": np.maximum(2 * right - 1, 0.01)}


def decode(margins: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest class, its probability, and the runner-up's, for each row of bit margins."""
    loss = np.log1p(np.exp(-4 * margins[:, None, :] * model["codes"][None])) @ model["trust"]
    odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
    odds /= odds.sum(axis=1, keepdims=True)
    ranked = np.sort(odds, axis=1)
    return odds.argmax(axis=1), ranked[:, -1], ranked[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))


def learn(docs: DataFrame, sample: int = SAMPLE) -> dict | None:
    """Fit the classifiers on about `sample` rows of `docs` (doc_id, text, lang), as many of each language, chosen by a hash of doc_id.

    Rows with null text or lang teach nothing. None if no row is left.
    """
    known = docs.where("lang is not null and text is not null")
    # One row per language, as many as the model has classes. Sent to the texts, so that these are sampled where they lie.
    counts = known.groupBy("lang").count().collect()
    rates = docs.sparkSession.createDataFrame([(r["lang"], sample / (len(counts) * r["count"])) for r in counts], "_lang string, _rate double")
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.join(F.broadcast(rates), F.col("lang") == F.col("_lang")).where(unit < F.col("_rate")).select("lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=1_000_000):
            rows = [r.tobytes() for r in trigram_features(texts(piece))]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = sorted((r.lang, bytes(r.features)) for r in chosen.mapInArrow(features, "lang string, features binary").collect())
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(f, np.float32) for _, f in rows]), [lang for lang, _ in rows])


def identify(docs: DataFrame, model: dict | None) -> DataFrame:
    """The language of each row of `docs` (doc_id, text): (doc_id, lang_pred, score, ambiguous).

    Texts that are null or have no letter are `und` with score 0, as is everything if there is no model.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=1_000_000):
            lettered = piece.column(2).to_numpy(zero_copy_only=False)
            if model is None:
                lettered[:] = False
                best, first, second = np.zeros(len(lettered), int), np.zeros(len(lettered)), np.zeros(len(lettered))
            else:
                best, first, second = decode(trigram_features(texts(piece)) @ model["weights"][:-1] + model["weights"][-1], model)
            names = np.array((model or {"classes": [UNKNOWN]})["classes"], object)[best]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column(0),
                "lang_pred": pa.array(np.where(lettered, names, UNKNOWN), pa.string()),
                "score": np.where(lettered, first, 0.0),
                "ambiguous": ~lettered | (first - second < AMBIGUOUS),
            })

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
