"""Byte-level BPE token ids on executors, from a tokenizer file read once on the driver."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the tokenizer family splits text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_ranks(path: str) -> bytes:
    """The vocabulary of a byte-level BPE ``tokenizer.json``: one hex token per id, then special tokens with their ids.

    Refuses a file whose merges aren't ranked by token id, because ids are used as ranks.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    vocabulary = {word: at for word, at in model["vocab"].items() if word not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ranks = [vocabulary[word] for word in merged]
    if ranks != sorted(ranks) or sorted(vocabulary.values()) != list(range(len(vocabulary))):
        raise ValueError(f"{path}: merges are not in the order of token ids")
    letters = _byte_letters()
    words = sorted(vocabulary, key=vocabulary.get)
    return b"\n".join([*(bytes(letters[c] for c in word).hex().encode() for word in words),
                       *(f"{word.encode().hex()} {at}".encode() for word, at in special.items())])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary; a Python worker keeps it for its next tasks."""
    lines = [line.decode().split(" ") for line in ranks.split(b"\n")]
    words = [bytes.fromhex(line[0]) for line in lines if len(line) == 1]
    special = {bytes.fromhex(line[0]).decode(): int(line[1]) for line in lines if len(line) == 2}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=special,
                             mergeable_ranks={word: at for at, word in enumerate(words)})


_LONG_SPACE = re.compile(r"\s{50000,}")


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. Special tokens written in it get their own ids, and the text between them is split apart.

    Very long white space is cut out for the splitter, whose stack it would overflow: all of a
    run but its last character is one piece, unless the text ends there.
    """
    if any(token in text for token in encoding.special_tokens_set):
        longest = sorted(encoding.special_tokens_set, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest))})", text)
        return np.concatenate([[encoding.encode_single_token(part)] if at % 2 else token_ids(encoding, part)
                               for at, part in enumerate(parts)]).astype(np.uint32)
    if len(text) < 50000 or not (runs := list(_LONG_SPACE.finditer(text))):
        return np.asarray(encoding.encode_ordinary(text), np.uint32)
    parts, at = [], 0
    for run in runs:
        stop = run.end() - (run.end() < len(text))
        parts += encoding.encode_ordinary(text[at:run.start()])
        parts += encoding._encode_single_piece(text[run.start():stop])
        at = stop
    return np.asarray(parts + encoding.encode_ordinary(text[at:]), np.uint32)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
