"""Encoding against the tokenizers library, and packed id files, on strings made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tubejoin.llm import bpe, id_files

ODD = [
    "", " ", "  a", "a  ", "it's we'll they've 'street ''s x's I'm\n'd", "Hello  world\n\n  foo \t bar<|endoftext|> baz<|endoftext|>",
    "a" * 3000, "ÃÂ" * 600, "日本語テキスト 123456 ½ é é İ ΣΑΣ", " \x85z\x1c1", "-" * 1000 + "=" * 333, "😀👍🏽 ok", "\n's 's don''t",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    draw, tokens = random.Random(3), sorted(library.get_vocab())
    samples = ODD + ["".join(draw.choices(tokens, k=40)) for _ in range(200)] + ["".join(draw.choices("ab'st  \n12!-lvre", k=40)) for _ in range(200)]
    encoder = bpe.Bpe(bpe.read_definition(name))
    ids, offsets = encoder.encode(pa.array(samples, pa.large_string()))
    for text, a, b in zip(samples, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_pieces_need_only_a_window():
    encoder = bpe.Bpe(bpe.read_definition("byte_bpe_50k.json"))
    assert encoder.lookahead < 1000
    text = "".join(random.Random(1).choices("theandingionest", k=50_000))
    ids, _ = encoder.encode(pa.array([text], pa.large_string()))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None, ODD[4], ODD[4]])] + [(None, "a", "x")], "doc_id long, text string, n_tokens string")
    rows = bpe.round_trip(docs, bpe.read_definition("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count() and all(r.same for r in rows)
    assert bpe.round_trip(docs.limit(0), bpe.read_definition("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("ids", [[7], list(range(3000)), [2] * 5000, np.random.default_rng(1).integers(0, 49408, 4000).tolist()])
def test_blocks_decode_to_the_same_ids(ids):
    payloads = id_files.encode_blocks(np.array(ids))
    assert id_files.decode_blocks(payloads, len(ids)).tolist() == ids
    last = id_files.decode_blocks(payloads[-1:], (len(ids) - 1) % id_files.BLOCK + 1)  # a block needs no other
    assert last.tolist() == ids[-len(last) :]


def test_carries_reach_over_full_words():
    words = np.array([[7, 2**32 - 1, 2**32 - 1, 5, 1, 2], [3, 9, 4, 8, 1, 2]], np.uint32)
    settled = np.array([[1, 1, 1, 0, 1, 1], [0, 1, 0, 0, 1, 1]], bool)
    carried = np.array([[0, 0, 0, 1, 0, 0], [0, 0, 0, 1, 0, 0]], bool)
    first, second = id_files._payloads(words, settled, carried)
    assert np.frombuffer(first, "<u4").tolist() == [8, 0, 0, 1, 2] and np.frombuffer(second, "<u4").tolist() == [10, 1, 2]


def test_unpredictable_ids_cost_little_more_than_their_choice():
    ids = np.random.default_rng(5).integers(300, 1324, 40 * id_files.BLOCK)  # ten bits each
    assert sum(map(len, id_files.encode_blocks(ids))) * 8 < 11.5 * len(ids)


def test_id_files(spark, scratch_dir):
    texts = [*ODD, None, "ab ab ab " * 3000]
    docs = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    id_files.write_ids(docs, f"{scratch_dir}/ids", bpe.read_definition("word_bpe_49k.json"))
    found = {r.doc_id: r for r in id_files.id_summary(id_files.read_ids(spark, f"{scratch_dir}/ids")).collect()}
    library, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for i, text in sorted((90 - i, t or "") for i, t in enumerate(texts)):
        ids = library.encode(text, add_special_tokens=False).ids + [id_files.END]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damaged_blocks_are_noticed(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    id_files.write_ids(docs, f"{scratch_dir}/ids", bpe.read_definition("word_bpe_49k.json"))
    damaged = F.transform("blocks", lambda b: F.encode(F.lit("made-up!"), "UTF-8"))
    files = spark.read.parquet(f"{scratch_dir}/ids").withColumn("blocks", damaged)
    files.write.parquet(f"{scratch_dir}/damaged")
    with pytest.raises(Exception, match="checksum"):
        id_files.read_ids(spark, f"{scratch_dir}/damaged").collect()
