"""Byte-level BPE token ids from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tiktoken import Encoding

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def load_encoding(path: str) -> Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json`` whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = _byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: Encoding, text: str) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit numbers; special tokens in it keep their ids."""
    return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()
