"""Token counts equal those of the vocabulary's own library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import documents, no_documents
from tripflow.llm import token_counts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary(os.environ["TOKENIZER_DIR"])


ODD = ["", " ", " " * 15, " " * 16, " " * 17, " " * 47 + "word", "a" * 5_000, "ab" * 3_000, " \n " * 40, "<s> </s> <unk>", "\x00", "▁▁a b",
       "日本語の文章" * 50, "🙂é２ ﬁ", "=" * 700, "    def x():\n        return 1\n" * 20, "etaoin" * 500]


def test_odd_texts(library, vocabulary):
    got = token_counts.TokenCounter(vocabulary).count(ODD)
    assert got == [len(ids) for ids in library.encode(ODD)]


@pytest.mark.parametrize("parts", ["aetoins", "abcdefghijklmnopqrstuvwxyz", ["th", "e", " ", "  ", "\n", "1", "23", "é", "日", "==", "in", "er", "▁", "🙂", "-", "_", "A", "S."]])
def test_random_strings(library, vocabulary, parts):
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 70))) for _ in range(3_000)]
    assert token_counts.TokenCounter(vocabulary).count(texts) == [len(ids) for ids in library.encode(texts)]


def test_merges_follow_rank_and_place():
    """A small vocabulary, worked by hand: later merges may take what an earlier one made."""
    scores = {letter: -100.0 for letter in "▁abc"} | {"ab": -3.0, "abc": -1.0, "ca": -2.0, "aa": -4.0}
    vocabulary = token_counts.build_vocabulary(scores)
    # "abcab": ca is merged first, so abc can't be formed.
    words = ["abc", "abcab", "aaa", "aaaa", "abab", "xéa", ""]
    assert token_counts.merge_counts(words, vocabulary).tolist() == [1, 3, 2, 2, 2, 4, 0]


def test_forgotten_pre_tokens_are_counted_again(library, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PRE_TOKENS", 3)
    counter, texts = token_counts.TokenCounter(vocabulary), ["one two three four five", "two three six " * 5, "x" * 100]
    for _ in range(2):
        assert counter.count(texts) == [len(ids) for ids in library.encode(texts)]


def test_documents_are_counted_row_by_row(spark, library, vocabulary):
    texts = [None, "", "same text", "same text", "long words " * 40_000, "é"]
    counted = token_counts.count_tokens(documents(spark, texts), vocabulary, batch_characters=1_000)
    assert counted.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint")]
    assert sorted(map(tuple, counted.collect())) == [(n, len((t or "").encode()), len(library.encode(t or ""))) for n, t in enumerate(texts)]
    assert token_counts.count_tokens(no_documents(spark), vocabulary).isEmpty()
