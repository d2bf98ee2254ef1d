"""Test token IDs and counts against the reference tokenizer libraries."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from rankshelf.llm.subwords import (
    BpeTokenizer,
    load_bpe_tokenizer,
    build_whole_token_lookup,
)
from rankshelf.llm.token_counts import count_tokens, load_token_counter
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows

TEXT_FRAGMENTS = [
    *"the ing aaa 's 'RE 7 ?! É ß × <|endoftext|>".split(),
    " ",
    "\n",
    "\u0301",
    "\u0085",
    "\x1c",
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=3)), max_size=12
).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT_STRATEGY), max_size=6))
def test_token_ids_match_reference(subwords, library_ids, texts):
    assert subwords.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == list(
        map(library_ids, texts)
    )


def test_latin_character_tokenization_matches_reference(subwords, library_ids):
    texts = [
        f"a{chr(code)}b {chr(code)}1{chr(code)}!{chr(code) * 2}"
        for code in range(0x180)
    ]
    assert subwords.encode(pa.array(texts)).to_arrow().to_pylist() == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_vocabulary_matches_reference():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert (
        load_bpe_tokenizer(path).encode(pa.array(texts)).to_arrow().to_pylist()
        == expected
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_whole_token():
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert {b"ab", b"bc", b"abc"} & build_whole_token_lookup(tokenizer).keys() == {
        b"ab",
        b"bc",
    }
    n_tokens, n_whole_tokens = BpeTokenizer(tokenizer.to_str()).count(
        pa.array(["abc", "bc"])
    )
    assert (n_tokens.tolist(), n_whole_tokens.tolist()) == ([2, 1], [0, 1])

    dropout_config = json.loads(tokenizer.to_str())
    dropout_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        BpeTokenizer(json.dumps(dropout_config))


def test_token_counts_for_edge_case_documents(odd_docs, subwords, library_ids):
    counts_df = count_tokens(odd_docs, subwords, limit=1).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "label"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 1,
            "extra",
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return load_token_counter(path), SentencePieceProcessor(model_file=path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            TEXT_STRATEGY | st.sampled_from(["▁", " ", " " * 19, "<s>", "<0x41>"])
        ).map("".join),
        max_size=4,
    )
)
def test_sentencepiece_counts_match_reference(pieces, texts):
    counter, reference_tokenizer = pieces
    n_tokens, _ = counter.count(pa.array(texts, pa.string()))
    assert n_tokens.tolist() == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]


def test_sentencepiece_counts_for_edge_case_documents(odd_docs, no_docs, pieces):
    counter, reference_tokenizer = pieces
    count_rows = (
        count_tokens(odd_docs, counter)
        .select("doc_id", "n_tokens", "n_whole_tokens")
        .collect()
    )
    assert sort_rows(row[:2] for row in count_rows) == sort_rows(
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert {
        row.doc_id: row.n_whole_tokens for row in count_rows if row.doc_id in (5, 8)
    } == {5: 1, 8: 0}
    assert count_tokens(no_docs, counter).collect() == []


def test_counts_text_exceeding_slice_size(spark, subwords):
    docs_df = spark.sql(
        "SELECT repeat('two words ', int(id) * 500000) AS text FROM range(0, 3, 1, 1)"
    )
    assert [
        row.n_tokens for row in count_tokens(docs_df, subwords).drop("text").collect()
    ] == [0, 1_000_000, 2_000_000]


def test_empty_input(no_docs, subwords):
    assert count_tokens(no_docs, subwords).collect() == []
