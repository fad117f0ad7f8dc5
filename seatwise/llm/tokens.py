"""Byte-pair token ids from a rank file, for use inside tasks."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary splits a text before merging bytes; no token crosses a split.
PRE_TOKEN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
             r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_ranks() -> str:
    """The rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.lru_cache(maxsize=2)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file (``base64(token) rank`` lines), loaded once per process.

    The end-of-text marker takes the first id after the ranks.
    """
    with open(ranks_path, "rb") as lines:
        pairs = [line.split() for line in lines]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=PRE_TOKEN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def encode(text: str, ranks_path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; a marker in the text is one id."""
    return encoder(ranks_path).encode_to_numpy(text, allowed_special="all")
