"""Token ids of texts under a byte-level BPE vocabulary, computed in bulk."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
import tokenizers

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenEncoder:
    """Ids of texts under the vocabulary file ``path`` of the ``tokenizers`` library.

    The same ids as that library gives, several times faster; a special token
    written out in a text has its own id there too.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], content["added_tokens"]
        byte_of = byte_alphabet()
        ranks = {}
        for token, number in model["vocab"].items():
            if all(c in byte_of for c in token):
                ranks[bytes(byte_of[c] for c in token)] = number
        ranks = dict(sorted(ranks.items(), key=lambda item: item[1])[: 256 + len(model["merges"])])
        special = {token["content"]: token["id"] for token in added}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit numbers."""
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # The split pattern runs out of stack on about a million blanks in a row.
            ids = self.plain.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text in which special tokens are ordinary text."""
        try:
            return self.encoding.encode_ordinary(text)
        except ValueError:
            literal = tokenizers.Tokenizer.from_file(self.path)
            literal.encode_special_tokens = True
            return literal.encode(text, add_special_tokens=False).ids

    @cached_property
    def plain(self) -> tokenizers.Tokenizer:
        """The slower encoder, which takes every text."""
        return tokenizers.Tokenizer.from_file(self.path)


@lru_cache(maxsize=2)
def token_encoder(path: str) -> TokenEncoder:
    """One encoder per worker process and vocabulary file."""
    return TokenEncoder(path)
