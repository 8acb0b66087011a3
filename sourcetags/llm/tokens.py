"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

# How the vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_encodings: dict = {}


def byte_bpe(spark: SparkSession, folder: str | None = None) -> Callable[[str | None], np.ndarray]:
    """A function for use inside tasks: the ids of a text (null: none) as unsigned 32-bit integers.

    ``folder`` (default: the environment variable TOKENIZER_DIR) holds ``byte_bpe_50k.tiktoken``.
    It is read here and broadcast, under 1 MB, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    key = uuid.uuid4().hex

    def encode(text: str | None) -> np.ndarray:
        if key not in _encodings:
            import tiktoken

            table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
            _encodings[key] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        return np.asarray(_encodings[key].encode(text or "", allowed_special="all"), np.uint32)

    return encode
