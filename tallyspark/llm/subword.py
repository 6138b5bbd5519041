"""Exact subword encoding that remembers the ids of words it has seen.

The tokenizer libraries encode word by word after they have split a text, so the
ids of a text are those of its words. Each distinct word goes through the library
once, and repeats cost a dictionary lookup. Texts whose words cannot be told
apart safely go through the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import sentencepiece
import tokenizers

REMEMBERED = 500_000
LONGEST = 64


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Remembered(dict):
    """Results of ``encode`` by word, for at most ``REMEMBERED`` short words at a time."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        value = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def _byte_letters() -> dict[int, int]:
    """The characters by which byte-level models write the bytes that cannot be printed; the others stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in printable)}


class ByteEncoder:
    """Byte-level BPE of the tokenizers library; strings of its special tokens in a text are ordinary text."""

    OTHER_SPACE = re.compile(r"[^\S \n]")
    # Letters and digits end a word of their own where ASCII punctuation follows.
    WORDS = re.compile(r"[ \n]*[0-9A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n!-/:-@\[-`{-~]|\Z)|[ \n]*[^ \n]+|[ \n]+")

    BYTE_LETTERS = _byte_letters()

    def __init__(self, model: bytes):
        self.library = tokenizers.Tokenizer.from_str(model.decode())
        self.library.encode_special_tokens = True
        self.size = self.library.get_vocab_size()
        self.merges = self.library.model
        # An added token that is not special can be any word, which only the whole library knows.
        special = all(token.special for token in self.library.get_added_tokens_decoder().values())
        self.words = Remembered(self._word if special else self._whole)

    def _word(self, word: str) -> bytes:
        """The ids of a word. The library never splits letters, so they go straight to its merges, which is faster."""
        letters = word.removeprefix(" ")
        if not letters.isalpha() or not letters.isascii() and max(letters) > "ÿ":
            return self._whole(word)
        written = word.replace(" ", "Ġ") if letters.isascii() else word.encode().decode("latin-1").translate(self.BYTE_LETTERS)
        return array("I", [token.id for token in self.merges.tokenize(written)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Spaces and line feeds begin words; other white space can join the one before it."""
        if self.OTHER_SPACE.search(text):
            return np.frombuffer(self._whole(text), dtype=np.uint32)
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.WORDS.findall(text))), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=4)
def byte_encoder(model: bytes) -> ByteEncoder:
    return ByteEncoder(model)


@lru_cache(maxsize=4)
def piece_library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)
