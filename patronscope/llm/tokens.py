"""Encoding whole texts with a given byte-level tokenizer.

The vocabulary is read once, where the job starts, as plain data; tasks build
the encoder from it. Ids are those that the ``tokenizers`` library gives for the
same file, at a fifth of the time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import tiktoken

#: Bytes of text that are worked on at a time; a longer text is taken whole.
SLICE = 1 << 22
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """A byte-level vocabulary: id by bytes, and id by name of the special tokens."""

    ids: dict[bytes, int]
    special: dict[str, int]


def read_byte_level(path: str) -> Vocabulary:
    """The vocabulary in a tokenizer's JSON file, whose ids must rise in the order of the merges."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    ids, merges = definition["model"]["vocab"], definition["model"]["merges"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if definition["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"not a byte-level tokenizer with ids in the order of its merges: {path}")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others are numbered from 256 on
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    return Vocabulary({bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}, special)


def encoder(vocabulary: Vocabulary, with_special: bool) -> tiktoken.Encoding:
    """An encoder; with ``with_special`` the names of special tokens become those tokens, else they are ordinary text."""
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=vocabulary[0], special_tokens=vocabulary[1] if with_special else {})


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in lists of about ``SLICE`` bytes; a null counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held
