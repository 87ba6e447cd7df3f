import os

import pytest
from tokenizers import Tokenizer

from tapwise.llm.token_counts import count_tokens, frequent_words


@pytest.fixture(scope="module")
def config() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def check(docs, config):
    texts = {r[0]: r[1] or "" for r in docs.select("doc_id", "text").collect()}
    library = Tokenizer.from_str(config)
    out = count_tokens(docs, config).collect()
    assert len(out) == docs.count()
    for r in out:
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False))), text[:60]


def test_odd_texts_equal_the_library(spark, config):
    texts = [None, "", " ", "  \n", "<|endoftext|>", "a <|endoftext|>  <|endoftext|><|endoftext|>b", "x  <|endoftext|>\n y"]
    texts += ["it's “quoted” ½ ١٢ 漢字 🙂🙂", "z" * 20_000, "word " * 50_000, "".join(map(chr, range(1, 0x3000)))]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), config)


def test_generated_documents_equal_the_library(spark, sf001, config):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), config)


def test_empty_table(spark, config):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), config).count() == 0


def test_frequent_words(spark):
    docs = spark.createDataFrame([("a b a",), ("a b",), (None,), ("c",)], "text string")
    assert frequent_words(docs, k=2) == ["a", "b"]
