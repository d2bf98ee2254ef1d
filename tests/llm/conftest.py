"""Fixtures for our BPE tokenizer, the reference tokenizer, and small edge-case document DataFrames."""

import os

import pytest
from tokenizers import Tokenizer

from rankshelf.llm.shipping import ship_library
from rankshelf.llm.subwords import DEFAULT_VOCABULARY, load_bpe_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_library(spark.sparkContext)


@pytest.fixture(scope="session")
def subwords():
    return load_bpe_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
