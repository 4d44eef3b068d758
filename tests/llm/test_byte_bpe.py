import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from rfmlab.llm.byte_bpe import RANKS, Vocabulary, decode, token_digests, tokenized_documents

#: The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_tokenizer_library(reference):
    rng = random.Random(11)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", " ", "　", "'", "'s", "'re", "'ll", "'LL", "'x", "''", "s", "re", "ve", "l", "word", "É", "ß", "12", "½", "٣", ".", ",", "!?", "_", "漢字", "👍🏽", "é", "\x1c", "\x00", "<|endoftext|>"]
    vocabulary = Vocabulary(PATH)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(6000)] + ["".join(rng.choices(parts, k=5000)), "ab" * 700, "a" * 999, " " * 3000 + "x", "\n" * 500]
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        assert ids == reference.encode_ordinary(text), repr(text[:200])
        assert vocabulary.decode(ids) == text.encode()


def test_columns_and_odd_rows(spark, reference):
    rows = [(1, "Hello there, it's 2024!", "x"), (2, None, "y"), (3, "", "z"), (None, "naïve  café ", None), (1, "Hello there, it's 2024!", "x"), (5, "long text's end. " * 60_000, "w")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    got = tokenized_documents(docs, PATH).withColumn("back", decode(spark, F.col("ids"), PATH)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        assert r.ids == reference.encode_ordinary(text)
        assert hashlib.sha256(r.back).digest() == hashlib.sha256(text.encode()).digest()
        data = text.encode()
        for i in range(min(50, len(r.ids))):
            assert data[r.offsets[i] :].startswith(reference.decode_single_token_bytes(r.ids[i]))
    assert tokenized_documents(docs.where("doc_id > 9"), PATH).count() == 0


def test_checksums_of_all_documents(spark, sf_small, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = token_digests(spark, sf_small).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
