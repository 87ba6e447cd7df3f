import hashlib
import os
import random

import pytest
import tiktoken

from tapwise.llm.bpe import PerfectHash, decode, encode, encoding_digests, merge, read_ranks
from tapwise.llm.pretokens import SPLIT_PATTERN, hash_strings


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def test_perfect_hash_finds_exactly_its_keys():
    for n in (0, 1, 2, 7, 5000):
        words = [b"%d" % i for i in range(2 * n)]
        table = PerfectHash(hash_strings(words[:n]))
        assert table.find(hash_strings(words)).tolist() == [*range(n), *[-1] * n]


def test_merging_equals_the_library(rank_file, library):
    ranks, rng = read_ranks(rank_file), random.Random(1)
    for _ in range(3000):
        piece = bytes(rng.choice(b"aabcdeinorst t,\xc3\xa9") for _ in range(rng.randrange(1, 40)))
        assert merge(piece, ranks) == library._encode_single_piece(piece)


def test_odd_texts_equal_the_library(spark, rank_file, library):
    every = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = [None, "", " ", "  a  b\n\n c \t", "it's we'll 'S’s", "x" * 30_000, "<|endoftext|> text", "ab " * 40_000]
    texts += ["".join(f"a{c}{c} 1{c}" for c in every[i:i + 50]) for i in range(0, len(every), 50)]
    ranks = read_ranks(rank_file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "tokens")
    out = {r.doc_id: r for r in decode(encode(docs, ranks, text_col="tokens"), ranks).collect()}
    for i, text in enumerate(texts):
        assert out[i].tokens == library.encode_ordinary(text or ""), (i, text[:40])
        assert bytes(out[i].decoded) == (text or "").encode()


def test_digests_of_generated_documents(spark, sf001, rank_file, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in encoding_digests(docs, rank_file).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(texts[r.doc_id].encode()))


def test_empty_table(spark, rank_file):
    assert encoding_digests(spark.createDataFrame([], "doc_id long, text string"), rank_file).count() == 0
