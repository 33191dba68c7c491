"""Token ids of byte-level BPE tokenizer files, as the tokenizers library gives them.

The vocabulary is read from the JSON file and run by tiktoken, which is several times faster and gives the
same ids. Its split pattern gives up on very long runs of white space; such texts go to the tokenizers library.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, and its byte.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Encodes texts with the tokenizer described by ``source``, the text of its JSON file."""

    def __init__(self, source: str):
        described = json.loads(source)
        steps = described["pre_tokenizer"]
        if steps["type"] != "ByteLevel" or steps["add_prefix_space"] or described["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte_of = byte_characters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self.tokens = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.source = source
        self.exact: dict[bool, Tokenizer] = {}

    def encode(self, text: str, special_tokens: bool = True) -> np.ndarray:
        """The ids of a text. Special tokens' strings in it are those tokens, or ordinary text if not wanted."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special_tokens else set(),
                                             disallowed_special=())
        except ValueError:
            if special_tokens not in self.exact:
                self.exact[special_tokens] = Tokenizer.from_str(self.source)
                self.exact[special_tokens].encode_special_tokens = not special_tokens
            return np.array(self.exact[special_tokens].encode(text, add_special_tokens=False).ids, dtype=np.uint32)
