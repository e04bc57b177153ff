import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm import byte_pairs

SCHEMA = "doc_id long, text string, token_ids string"
# Made up for the test: odd white space, special-token text, long runs, other scripts.
TEXTS = [
    "plain words, don't  split  here\n\n next", "", None, "   ", "a  b　　 c\x1c d!\x1c e",
    "end<|endoftext|> of <|endoftext|>text", "x" * 5000, "日本語のテキスト 123 ½ é́", "tail   ",
    "plain words, don't  split  here\n\n next", "\x85 \x85a \t\t b", "'s 't ''s 're", "😀 😀😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_whole_text_encoding(spark, tokenizer):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no key", "clash"), (0, "again", "c")]
    vocabulary = byte_pairs.default_vocabulary()
    encoded = byte_pairs.encode(spark.createDataFrame(rows, SCHEMA), vocabulary).drop("text")
    got = byte_pairs.decode(encoded, vocabulary).collect()
    expected = sorted(
        (str(i), ids := tokenizer.encode(t or "", add_special_tokens=False).ids,
         tokenizer.decode(ids, skip_special_tokens=False))
        for i, t, _ in rows
    )
    assert sorted((str(r.doc_id), r.token_ids, r.text) for r in got) == expected


def test_both_steps_in_one_pass(spark):
    vocabulary = byte_pairs.default_vocabulary()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    both = byte_pairs.encode_and_decode(docs, vocabulary)
    apart = byte_pairs.decode(byte_pairs.encode(docs, vocabulary).drop("text"), vocabulary)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, apart.select(both.columns).collect()))
    assert both._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert byte_pairs.encode(empty, byte_pairs.default_vocabulary()).collect() == []


def test_ids_that_stand_for_no_whole_text(spark, tokenizer):
    smile = tokenizer.encode("😀", add_special_tokens=False).ids
    # Made up for the test: a character cut in two between documents, and NULLs.
    rows = [(0, smile[:1]), (1, smile[1:]), (2, None), (3, []), (4, [None, *smile, None]), (5, [None])]
    ids = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(1)
    got = {r.doc_id: r.text for r in byte_pairs.decode(ids, byte_pairs.default_vocabulary()).collect()}
    halves = [tokenizer.decode(part, skip_special_tokens=False) for part in (smile[:1], smile[1:])]
    assert len(smile) > 1
    assert got == {0: halves[0], 1: halves[1], 2: None, 3: "", 4: "😀", 5: ""}
    nothing = byte_pairs.decode(ids.where("doc_id = 2"), byte_pairs.default_vocabulary())
    assert [r.text for r in nothing.collect()] == [None]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t\x1c\x1f\x85　'sa!é.,$<|>7_-")))
def test_words_encode_apart(tokenizer, text):
    words = byte_pairs.WORDS.findall(text)
    assert "".join(words) == text
    apart = [i for w in words for i in tokenizer.encode(w, add_special_tokens=False).ids]
    assert apart == tokenizer.encode(text, add_special_tokens=False).ids


def test_document_digests(spark, data_root, tokenizer):
    base = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = byte_pairs.encoded_documents_at(spark, base).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
