import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from loggerlake.llm.corpus_queries import word_vocabulary
from loggerlake.llm.subword import WORD_END, SubwordEncoder, encode_texts, token_digests


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    with open(word_vocabulary(), encoding="utf-8") as file:
        return SubwordEncoder(file.read())


def test_random_texts_encode_like_the_library(library, encoder):
    rng = random.Random(2)
    letters = "abtheingz'sSTΣσςİıK éÉ\u0301é́ß中文12٣½!?.…<|>\x1c\x85\u00a0\n\t\x00😀👍🏽ﬁǅ"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(16)))
        text += rng.choice(["", "", "", "<|endoftext|>", "<|startoftext|>" + text])
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == expected, repr(text)
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_pairs_stay_apart_as_in_plain_merging(encoder):
    table, rng = encoder.table, random.Random(5)
    tokens = list(table.letters)
    within = [token for token, letters in table.letters.items() if ord(letters[-1]) < WORD_END]
    for before, token in zip(rng.choices(within, k=20_000), rng.choices(tokens, k=20_000), strict=True):
        apart = [table.letters[before], table.letters[token]]
        assert table.follows(before, token) == (table.merged("".join(apart)) == apart), apart


def test_documents_encode_like_the_library(spark, small_root, library):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for row in token_digests(encode_texts(documents, word_vocabulary())).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "a", 3), (4, "ab " * 40_000, 4), (4, "ab " * 40_000, 4)], "doc_id bigint, text string, token_ids int")
    got = encode_texts(rows, word_vocabulary())
    assert sorted(len(r["token_ids"]) for r in got.collect()) == [0, 0, 1, 40_000, 40_000]
    assert encode_texts(rows.limit(0), word_vocabulary()).count() == 0
