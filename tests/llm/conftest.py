"""Fixtures for the tokenizer under test and the tiktoken reference encoder that it must match."""

import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from shelfkin.llm.bpe import Tokenizer
from shelfkin.llm.pre_tokens import SPLIT_PATTERN
from shelfkin.llm.queries import RANK_FILE, load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_default_tokenizer()


@pytest.fixture(scope="session")
def public_encoder() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
