"""Byte-pair encoding of whole texts with a public vocabulary, a rank file as tiktoken reads it."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from aerotrail.llm.common import send_library

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_TYPE = np.dtype("<u4")
LONGEST_SPACE = 200_000  # characters; the pattern's look-ahead fails on runs of white space not much longer


def without_long_spaces(text: str) -> list[str]:
    """The text, cut inside runs of white space over LONGEST_SPACE characters only."""
    if len(text) <= LONGEST_SPACE:
        return [text]
    runs = (m.span() for m in re.finditer(r"\s+", text))
    cuts = [at for start, end in runs for at in range(start + LONGEST_SPACE, end, LONGEST_SPACE)]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the standard vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str | None = None) -> bytes:
    return Path(vocabulary_file(path)).read_bytes()


class Encoder:
    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end_of_text = max(table.values()) + 1
        self.byte_lengths = np.zeros(self.end_of_text, np.int64)
        self.byte_lengths[list(table.values())] = [len(token) for token in table]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens in it are ordinary text."""
        return np.concatenate([np.array(self.encoding.encode_ordinary(t), ID_TYPE) for t in without_long_spaces(text)])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return Encoder(ranks)


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary file's content as a broadcast value: tasks need no file of their own."""
    send_library(spark)
    return spark.sparkContext.broadcast(read_vocabulary(path))
