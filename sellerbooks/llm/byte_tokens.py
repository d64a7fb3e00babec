"""Token ids of a byte-level vocabulary, for texts of any kind."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's byte-level encoding splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's splitter runs out of stack on much longer runs of blanks.
BLANKS = 50_000

#: Bytes that byte-level vocabularies write as the character of that number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]

LONG_BLANKS = re.compile(rf"\s{{{BLANKS}}}")


@lru_cache(maxsize=1)
def byte_of_character() -> dict[str, int]:
    hidden = [byte for byte in range(256) if byte not in PRINTED]
    return {chr(byte): byte for byte in PRINTED} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


def word_bytes(word: str) -> bytes:
    """Bytes of a vocabulary entry."""
    known = byte_of_character()
    return bytes(known[character] for character in word)


class ByteTokenizer:
    """Encoder from the text of a ``tokenizers`` file.

    With ``special``, special tokens such as ``<|endoftext|>`` in a text get their own ids; otherwise
    they are plain text. ``tiktoken`` encodes most texts, four times as fast, with the same ids;
    ``tokenizers`` those with very long runs of blanks.
    """

    def __init__(self, definition: str, special: bool):
        self.definition, self.special = definition, special
        parsed = json.loads(definition)
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.bytes_of = {id: word_bytes(word) for word, id in parsed["model"]["vocab"].items() if word not in added}
        ranks = {word: id for id, word in self.bytes_of.items()}
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.allowed = "all" if special else set()

    @cached_property
    def any_text(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= BLANKS and LONG_BLANKS.search(text):
            return self.any_text.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special=self.allowed, disallowed_special=())


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str, special: bool) -> ByteTokenizer:
    """The encoder, made once per process."""
    return ByteTokenizer(definition, special)
