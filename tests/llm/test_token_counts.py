"""Token counts against the libraries, and what the cache spares. All texts are made up for the test."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from tubejoin.llm import token_counts

ODD = [None, "", " ", "   ", "a ", " a", "a  b   c ", "▁", "a▁b", "a b", "\x00x y\x00", "<s> no </s>\n\t<unk>", "日本語 é ﬁ 😀 ok", "x" * 5000, "- " * 3000]


def library_counts(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        return [len(e.ids) for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_those_of_the_library(spark, scratch_dir, name):
    draw = random.Random(8)
    texts = ODD + ["".join(draw.choices("ab the▁ing  \n.é", k=draw.randint(1, 80))) for _ in range(300)]
    rows = [(i if i % 50 else None, t, i) for i, t in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    vocabulary = token_counts.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found = token_counts.count_tokens(docs, vocabulary, scratch_dir, most=20).collect()
    counts = library_counts(name, [t or "" for t in texts]) * 2
    expected = [(i, len((t or "").encode()), n, n > 20) for (i, t, _), n in zip(rows, counts)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_only_new_texts_are_encoded(spark, scratch_dir, monkeypatch):
    sent = []
    encoded = token_counts._encoded

    def watched(new, vocabulary):
        sent.append(new.count())
        return encoded(new, vocabulary)

    monkeypatch.setattr(token_counts, "_encoded", watched)
    vocabulary = token_counts.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = lambda texts: {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(texts), vocabulary, scratch_dir).collect()}
    first = count(["one two", "one two", "three", None, ""])
    assert sent == [3]
    assert count(["three", "one two", "four five"])[1] == first[0] and sent == [3, 1]
    assert count(["three", "one▁two"]) == {0: first[2], 1: first[0]} and sent == [3, 1, 0]
    assert count([]) == {}
