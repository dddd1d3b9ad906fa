"""Exact token ids at corpus speed.

Neither vocabulary used here merges across a space that follows a visible character,
so a text can be encoded word by word.  Words repeat, and a bounded cache answers
most of them; the tokenizer itself only sees new ones.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np

RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"  # the same vocabulary with its special tokens
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_BYTES = 4  # ids are kept as little-endian unsigned 32-bit integers
# How the byte-level vocabulary cuts a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = re.compile(r"\s ")


class Vocabulary(NamedTuple):
    """A byte-level vocabulary: its rank file's content, and strings that are one token wherever they stand."""

    ranks: str
    special: tuple[tuple[str, int], ...] = ()


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary of a folder, by default ``$TOKENIZER_DIR``, with its special tokens."""
    with open(os.path.join(tokenizer_folder(folder), RANK_FILE), encoding="ascii") as file:
        ranks = file.read()
    with open(os.path.join(tokenizer_folder(folder), VOCABULARY_FILE), encoding="utf-8") as file:
        return Vocabulary(ranks, tuple((t["content"], t["id"]) for t in json.load(file)["added_tokens"]))


def piece_model(folder: str | None = None) -> bytes:
    """Content of the piece vocabulary's model file."""
    with open(os.path.join(tokenizer_folder(folder), PIECE_FILE), "rb") as file:
        return file.read()


class TokenEncoder(dict):
    """Encodes texts to the bytes of their token ids; as a dictionary, it caches words."""

    def __init__(self, source: Vocabulary, cached_words: int = 200_000):
        import tiktoken

        pairs = (line.split() for line in source.ranks.splitlines())
        self._ranked = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._ids = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=self._ranked, special_tokens={}).encode_ordinary
        self._cached_words = cached_words
        self._special = {text: array("I", [i]).tobytes() for text, i in source.special}
        self._cut = re.compile("|".join(f"({re.escape(text)})" for text in self._special)) if self._special else None

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        found = [b""] * (1 + max(self._ranked.values()))
        for token, i in self._ranked.items():
            found[i] = token
        return found

    def _fresh(self, text: str) -> bytes:
        return array("I", self._ids(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if len(self) >= self._cached_words:
            self.clear()
        bare = word.rstrip(".,")
        if bare != word and bare[-1:].isalpha():  # the marks are tokens of their own
            found = self[bare] + self._fresh(word[len(bare) :])
        else:
            found = self._fresh(" " + word)
        self[word] = found
        return found

    def _plain(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text):  # runs of white space are tokens of their own
            return self._fresh(text)
        head, *words = text.split(" ")
        return self._fresh(head) + b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, each as four little-endian bytes."""
        if self._special and any(map(text.__contains__, self._special)):
            parts = filter(None, self._cut.split(text))
            return b"".join(self._special.get(part) or self._plain(part) for part in parts)
        return self._plain(text)


class PieceEncoder(dict):
    """Encodes texts with a piece vocabulary, which puts a space before them; caches words likewise."""

    def __init__(self, model: bytes, cached_words: int = 200_000):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._cached_words = cached_words

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        return [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def _fresh(self, text: str) -> bytes:
        return array("I", self._model.encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._cached_words:
            self.clear()
        found = self[word] = self._fresh(word)
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` after a space, each as four little-endian bytes."""
        if "  " in text or "▁" in text or text[:1] in ("", " ") or text[-1] == " ":  # runs of spaces are tokens of their own
            return self._fresh(text)
        return b"".join(map(self.__getitem__, text.split(" ")))


def ids(encoded: bytes) -> np.ndarray:
    """The ids in an encoder's output."""
    return np.frombuffer(encoded, "<u4")


@lru_cache(maxsize=3)
def encoder(source: Vocabulary) -> TokenEncoder:
    """One encoder per Python worker, so that its cache outlives a task."""
    return TokenEncoder(source)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One piece encoder per Python worker."""
    return PieceEncoder(model)
