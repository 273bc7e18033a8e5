"""Token counts of texts, looked up in a cache by digest.

A count follows from a text's content and the tokenizer's version alone. Both
are reduced to digests and joined to the counts stored in a folder; only texts
that it lacks are encoded, each distinct one once, and their counts are added
to the folder for later runs.

An entry never changes once it is written, so a run that stops half-way leaves
only right entries behind, and runs that add the same entry do no harm.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tubejoin.llm.batches import pieces, texts
from tubejoin.llm.storage import stored
from tubejoin.session import fresh_dir

MOST_TOKENS = 4096

SPACE_MARK = "▁"  # how sentencepiece writes a space
SEGMENT = re.compile(" +[^ ]*")
MOST_REMEMBERED = 300_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """A tokenizer file, read once where the job starts: a .json of tokenizers or a .model of sentencepiece."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()
        self.json = path.endswith(".json")
        library = tokenizers if self.json else sentencepiece
        self.version = hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + self.content).hexdigest()
        self.by_segment = not self.json and _splits_at_spaces(self.content)

    def normal(self, text: Column) -> Column:
        """The text in a form that has the same tokens: null is empty, and where nothing but the space mark tells them apart, it is a space."""
        whole = F.coalesce(text, F.lit(""))
        return F.translate(whole, SPACE_MARK, " ") if self.by_segment else whole

    def counter(self) -> Callable[[str], int]:
        """A function that counts the tokens of a text in normal form as the library gives them."""
        if self.json:
            library = tokenizers.Tokenizer.from_str(self.content.decode())
            library.no_truncation()
            library.no_padding()
            return lambda text: len(library.encode(text, add_special_tokens=False).ids)
        library = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        if not self.by_segment:
            return lambda text: len(library.encode(text))
        counts = _SegmentCounts(library)
        return lambda text: sum(map(counts.__getitem__, SEGMENT.findall(" " + text))) if text else 0


def _splits_at_spaces(model: bytes) -> bool:
    """Whether a sentencepiece model encodes each run of spaces, with the word after it, on its own: merges never reach over a word's end."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    plain = spec.normalizer_spec
    as_is = not plain.precompiled_charsmap and plain.add_dummy_prefix and plain.escape_whitespaces and not plain.remove_extra_whitespaces
    return as_is and spec.trainer_spec.model_type == spec.trainer_spec.BPE and not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in spec.pieces)


class _SegmentCounts(dict):
    """Numbers of tokens by segment, each encoded when it is first met. Holds a bounded number of short segments."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        self.library, self.stop = library, len(library.encode("."))

    def __missing__(self, segment: str) -> int:
        n = len(self.library.encode("." + segment)) - self.stop  # the stop keeps the library from adding a space of its own
        if len(segment) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[segment] = n
        return n


def _encoded(new: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(digest, n_tokens) of texts in normal form (digest, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = vocabulary.counter()
        for piece in pieces(batches):
            counts = [count(text.as_py()) for text in texts(piece)]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return new.mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: str, most: int = MOST_TOKENS) -> DataFrame:
    """Tokens of each whole text of `docs` (doc_id, text): (doc_id, n_bytes, n_tokens, over_limit), one row for each of `docs`.

    `cache` is a folder that all executors reach; it need not exist yet and may serve several tokenizers. `over_limit` tells
    whether there are more than `most` tokens. Null texts count as empty and have none. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, f"{cache}/tokenizer={vocabulary.version}"
    digest = F.unhex(F.sha2(vocabulary.normal(F.col("text")), 256)).alias("digest")
    spark.createDataFrame([], "digest binary, n_tokens long").write.mode("append").parquet(folder)  # so that there is a folder to read
    known = lambda: spark.read.schema("digest binary, n_tokens long").parquet(folder)

    asked = docs.select(digest).distinct()
    missing = stored(asked.join(known(), "digest", "left_anti"), "count-missing")
    # One text of each digest goes on, so copies are dropped before any text moves.
    new = docs.select(digest, vocabulary.normal(F.col("text")).alias("text")).groupBy("digest").agg(F.any_value("text").alias("text"))
    _encoded(new.join(missing, "digest", "left_semi"), vocabulary).write.mode("append").parquet(folder)

    # Entries that two runs added at once are equal. Stored without them, the counts meet the rows in a join that can split a text's many copies.
    counts = stored(known().join(asked, "digest", "left_semi").distinct(), "count-found")
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest)
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > most).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Token counts of all documents by the 32,000-piece tokenizer in the folder TOKENIZER_DIR; without a `cache` folder, a new one."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, cache or fresh_dir(spark, "token-counts"))
