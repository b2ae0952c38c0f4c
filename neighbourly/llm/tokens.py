"""Byte-level byte-pair token ids of whole texts, word by word."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

#: How byte-level byte-pair vocabularies split text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000


def default_vocabulary_file() -> str:
    """The byte-level vocabulary, as ranks, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WideGap(Exception):
    """A text has white space beside a space or at an end, or a NUL."""


class BytePairWords(dict):
    """Maps words to their ids (as little-endian unsigned 16-bit numbers).

    A single space between two other characters always starts a new word, and
    merges never cross words. So a text's ids are those of its stretches
    between such spaces, in order, and a stretch that comes again is a
    dictionary look-up. Texts with wider gaps are encoded whole. Tokens that the
    vocabulary's JSON file, beside the ranks, adds to it have their own ids and
    separate the text around them.
    """

    def __init__(self, vocabulary_file: str):
        import tiktoken

        super().__init__()
        with open(vocabulary_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        with open(f"{os.path.splitext(vocabulary_file)[0]}.json", encoding="utf-8") as file:
            self.added = {token["content"]: array("H", [token["id"]]).tobytes() for token in json.load(file)["added_tokens"]}
        self.borders = re.compile("|".join(["(?!)", *map(re.escape, sorted(self.added, key=len, reverse=True))]))
        self.ids = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        inner = word[1:] if word[:1] == " " else word
        if not inner or inner[0].isspace() or inner[-1].isspace():
            raise WideGap
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = packed = array("H", self.ids(word)).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self.added):
            return self._plain(text)
        packed, at = [], 0
        for found in self.borders.finditer(text):
            packed += [self._plain(text[at : found.start()]), self.added[found[0]]]
            at = found.end()
        return b"".join([*packed, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        try:
            if "\0" in text:
                raise WideGap
            return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
        except WideGap:
            return array("H", self.ids(text)).tobytes()
