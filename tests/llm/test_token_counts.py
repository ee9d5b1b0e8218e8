import os

import pytest
from tokenizers import Tokenizer

from lossledger.llm import token_counts
from lossledger.llm.token_counts import count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR has no tokenizer file")

TEXTS = [None, "", " ", "hello world", "hello world", "a<|endoftext|>b", "Zażółć \n\n 123", "x" * 30000, "word " * 9000, "é é"]


def expected(rows):
    tokenizer = Tokenizer.from_file(FILE)
    return sorted((key, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for key, text in rows)


def test_counts_equal_the_tokenizer_and_fill_the_cache_once(spark, scratch_dir):
    rows, cache = list(enumerate(TEXTS)), os.path.join(scratch_dir, "cache")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, count_tokens(docs.repartition(3), FILE, cache).collect())) == expected(rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({text or "" for text in TEXTS})
    more = rows[3:] + [(50, "new text"), (51, "new text")]
    assert sorted(map(tuple, count_tokens(spark.createDataFrame(more, docs.schema), FILE, cache).collect())) == expected(more)
    assert spark.read.parquet(cache).count() == stored.count() + 1


def test_another_tokenizer_does_not_see_the_counts(spark, scratch_dir):
    other = os.path.join(scratch_dir, "other.json")
    with open(FILE) as source, open(other, "w") as target:
        target.write(source.read() + "\n")
    cache, docs = os.path.join(scratch_dir, "cache"), spark.createDataFrame([(1, "a b c", 4)], "doc_id long, text string, n_tokens int")
    for file in (FILE, other):
        assert [tuple(r) for r in count_tokens(docs, file, cache).collect()] == [(1, 5, 3)]
    assert spark.read.parquet(cache).count() == 2
    assert token_counts.count_tokens(docs.limit(0), FILE).collect() == []
