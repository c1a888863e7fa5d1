"""Shared fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
