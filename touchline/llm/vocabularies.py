"""Public tokenizers, loaded once per Python process from files that every machine has.

The byte-level vocabulary is read from its ``tokenizers`` file and run by
``tiktoken``, which gives the same ids in a fifth of the time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import sentencepiece
import tiktoken

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How a byte-level vocabulary splits text before merging: contractions, words, numbers, signs and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# The end of a run of white space too long for the splitter, whose last character belongs to what follows.
_LONG_RUN = re.compile(r"[^\S\x1C-\x1F]{10000,}(?=[^\S\x1C-\x1F][\S\x1C-\x1F])")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves and the others, in order, as the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """``tokens``: the bytes of each id; ``lengths``: how many."""

    tokens: list[bytes]
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(token) for token in tokens], dtype=np.int64))


@lru_cache(maxsize=4)
def byte_level(path: str) -> tuple[Callable[[str], list[int]], Vocabulary]:
    """The encoder of a byte-level BPE file; special tokens in a text are plain text to it."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[letter] for letter in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = (pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"])
    numbers = [content["model"]["vocab"]["".join(pair)] for pair in merged]
    if numbers != sorted(numbers):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    tokens = [b""] * (max(*ranks.values(), *special.values()) + 1)
    for token, i in (ranks | {text.encode(): i for text, i in special.items()}).items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in _LONG_RUN.finditer(text) if len(text) > 10_000 else ():
            ids += encoding.encode_ordinary(text[start : run.end()])
            start = run.end()
        return ids + encoding.encode_ordinary(text[start:])

    return encode, Vocabulary.of(tokens)


@lru_cache(maxsize=4)
def pieces(path: str) -> tuple[Callable[[str], list[int]], Vocabulary]:
    """The encoder of a sentence-piece model, which puts a space before the text; the mark for a blank in its pieces is a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return partial(model.encode, num_threads=1), Vocabulary.of(tokens)
