"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

A lexicon of word beginnings that mark toxic texts is learned from labelled
texts. Features are densities: words of the lexicon by strength, those near a
second-person word, capitals, punctuation and obfuscated spellings. Labels enter
through one bounded sample: half of it gives the lexicon, three tenths fit the
trees, and the rest, new to both, calibrates their margins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.llm.batches import WORD, pieces, texts, word_codes
from tubejoin.llm.storage import stored

SAMPLE = 12_000
MOST_ENTRIES = 5_000
LEAST_EVIDENCE = 25.0
STEMS = (4, 5, 6, 7, 8)
NEAR = 6
FEATURES = ("strong", "medium", "weak", "strongest", "near_you", "you", "capitals", "exclamations", "symbols", "obfuscated", "log_strong", "log_words")

# Second-person words in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself tu toi te ton ta tes vous votre vos du dich dir dein deine deinen ihr euch tú ti usted ustedes tus vosotros"
).split()


def learn_lexicon(labelled: DataFrame, most: int = MOST_ENTRIES, evidence: float = LEAST_EVIDENCE) -> dict[str, float]:
    """Word beginnings that toxic texts hold far more often, with their log-odds, from `labelled` (doc_id, text, toxic).

    A beginning needs a likelihood ratio (G squared) of `evidence` over texts; the `most` best are kept. Whole short words end in a space.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(F.concat(w, F.lit(" ")), 1, n) for n in STEMS]))))
    classes = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("n")).first()
    if not classes.t or not classes.n:
        return {}
    seen = labelled.select("toxic", F.explode(stems).alias("stem")).groupBy("stem")
    seen = seen.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    share = classes.t / (classes.t + classes.n)
    both = F.col("a") + F.col("b")
    ratio = 2 * (F.col("a") * F.log(F.col("a") / (both * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (both * (1 - share)))).otherwise(0.0))
    strength = F.log((F.col("a") + 0.5) / (classes.t + 1)) - F.log((F.col("b") + 0.5) / (classes.n + 1))
    found = seen.where("a > 0").select("stem", ratio.alias("ratio"), strength.alias("strength"))
    return {r.stem: r.strength for r in found.where((F.col("ratio") >= evidence) & (F.col("strength") > 1)).orderBy(F.desc("ratio"), "stem").limit(most).collect()}


def dense_features(lexicon: dict[str, float]):
    """A function for mapInArrow from (row, text) to (row, features), with FEATURES as an array of double."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, strengths = pa.array(list(lexicon), pa.large_string()), np.array([*lexicon.values(), 0.0])
        people = pa.array(SECOND_PERSON, pa.large_string())
        for piece in pieces(batches):
            codes, words, offsets = word_codes(texts(piece))
            bare = pc.utf8_lower(pc.replace_substring_regex(words, r"^[^\pL\pN]+|[^\pL\pN]+$", ""))
            spaced = pc.binary_join_element_wise(bare, *[pa.scalar(s, pa.large_string()) for s in (" ", "")])
            best = np.zeros(len(words))
            for n in STEMS:
                at = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(spaced, 0, n), entries), len(lexicon))
                np.maximum(best, strengths[at.to_numpy(zero_copy_only=False)], out=best)
            number = lambda x: x.to_numpy(zero_copy_only=False).astype(float)
            you = number(pc.is_in(bare, people))
            traits = np.stack([
                best > 4, (best > 2.5) & (best <= 4), (best > 0) & (best <= 2.5), you,
                number(pc.match_substring_regex(words, r"^\P{L}*\p{Lu}\p{Lu}+\P{L}*$")),
                number(pc.count_substring_regex(words, r"[!?]")), number(pc.count_substring_regex(words, r"[#$%&*|<>]")),
                number(pc.match_substring_regex(words, r"\pL[@$*0-9]+\pL")),
            ]).astype(np.float32)
            n = np.diff(offsets)
            text = np.repeat(np.arange(len(n)), n)
            sums = np.stack([np.bincount(text, t[codes], minlength=len(n)) for t in traits])
            top = np.zeros(len(n))
            np.maximum.at(top, text, best[codes])
            marked = np.concatenate(([0], np.cumsum(you[codes])))
            insults = np.flatnonzero(best[codes] > 2.5)
            low, high = np.maximum(insults - NEAR, offsets[text[insults]]), np.minimum(insults + NEAR + 1, offsets[text[insults] + 1])
            near = np.bincount(text[insults], marked[high] > marked[low], minlength=len(n))
            per = 100 / np.maximum(n, 1)
            rows = np.stack([*(sums[:3] * per), top, near * per, *(sums[3:] * per), np.log1p(sums[0] + sums[1]), np.log1p(n)], axis=1)
            flat = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([piece.column(0), flat], ["row", "features"])

    return run


class ToxicityModel:
    """A lexicon, boosted trees on its features, and the calibration of their margins."""

    def __init__(self, lexicon, trees, calibration, constant):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def margins(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows.withColumn("features", array_to_vector("features")))
        return scored.withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, texts_: DataFrame) -> DataFrame:
        """(row, score from 0 to 1) for `texts_` (row, text). `row` may be a struct. Null and empty texts get the score of a text without words."""
        kind = texts_.schema["row"].dataType.simpleString()
        if self.trees is None:
            return texts_.select("row", F.lit(self.constant).alias("score"))
        rows = texts_.select("row", "text").mapInArrow(dense_features(self.lexicon), f"row {kind}, features array<double>")
        scored = self.calibration.transform(self.margins(rows))
        return scored.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction_calibrated")).alias("score"))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, trees: int = 20) -> ToxicityModel:
    """Fit on about `sample` labelled rows, chosen by a hash of doc_id: `docs` (doc_id, text), `labels` (doc_id, toxic 0 or 1).

    Null labels and ids teach nothing; of several labels for an id the highest counts. Unless each part of the sample has both classes,
    the score is the same for all texts.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    rate = min(1.0, sample / max(1, known.count()))
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = docs.where(unit < rate).select("doc_id", "text").join(known.where(unit < rate), "doc_id")
    tenth = F.crc32(F.concat(F.lit("half"), F.col("doc_id").cast("string"))) % 10
    part = F.when(tenth % 2 == 0, "lexicon").when(tenth < 6, "trees").otherwise("calibration")
    chosen = stored(chosen.withColumn("part", part), "toxicity-sample")
    counts = {(r.part, r.toxic): r["count"] for r in chosen.groupBy("part", "toxic").count().collect()}
    if len(counts) < 6:
        toxic = sum(n for (_, t), n in counts.items() if t == 1)
        return ToxicityModel({}, None, None, toxic / max(1, sum(counts.values())))
    lexicon = learn_lexicon(chosen.where("part = 'lexicon'"))
    rows = chosen.where("part <> 'lexicon'").select(F.struct("part", "toxic").alias("row"), "text")
    rows = rows.mapInArrow(dense_features(lexicon), "row struct<part string, toxic long>, features array<double>")
    rows = stored(rows.select("row.*", "features"), "toxicity-features")
    fitted = rows.where("part = 'trees'").withColumn("features", array_to_vector("features"))
    boosted = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, seed=7, stepSize=0.2).fit(fitted)
    model = ToxicityModel(lexicon, boosted, None, 0.0)
    judged = model.margins(rows.where("part = 'calibration'")).select(F.col("toxic").cast("double").alias("toxic"), "margin")
    model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="prediction_calibrated").fit(judged)
    return model


def harmless_documents(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `most`, with all their columns, by a model learned from those of them that `labels` covers.

    A null or empty text is scored as one without words.
    """
    model = learn(docs, labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return model.score(docs.select(row, "text")).where(F.col("score") < most).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs.where(~held_out), labels.where(~held_out))
    found = model.score(docs.select(F.col("doc_id").alias("row"), "text")).withColumnRenamed("row", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
