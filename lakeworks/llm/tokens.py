"""Byte-level BPE token ids inside Spark tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# How a text is cut into the pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"


def ranks_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once in each Python worker.

    Strings that look like special tokens are encoded as ordinary text.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
