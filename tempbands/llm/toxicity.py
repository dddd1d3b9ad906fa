"""Toxicity scores that see through disguised words.

Disguised words are read as the output of a noisy channel that swaps letters for
look-alikes, repeats them, or sets them apart.  A Viterbi search over each word's
lattice of possible letters, under a character language model of the whole corpus,
restores them.  The restored text is scored with words and word beginnings that
labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
RARE = 5.0  # nats; a letter doubled where the corpus does so less often than that is a disguise
WORDS_KEPT = 20_000  # by each cache of a task
LETTERS = 27  # a to z, and 0 for everything between words
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
WORD = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<!\S)[\w$@!|+*](?:[ ][\w$@!|+*]){2,}[ ][\w$@](?!\S)")  # a mark set apart at the end is punctuation
SPLIT = re.compile(r"[\w$@!|+*](?:[._\-][\w$@!|+*]){3,}")
DOUBLE = re.compile(r"([^\W\d_])\1")
EDGES = ".,;:?!\"'()[]{}<>«»„“”…*"


@dataclass(frozen=True)
class ToxicityOptions:
    """``max_training_rows`` bounds the labelled sample that the word list is learned from."""

    max_training_rows: int = 20_000
    prefixes: tuple[int, ...] = (4, 5, 6, 7)
    least_texts: int = 3
    prior_texts: float = 12.0  # clean texts that every word is taken to have been seen in besides
    least_precision: float = 0.95
    channel_cost: float = 1.0  # of each look-alike letter, in nats


def _folding() -> np.ndarray:
    """Latin-1 bytes to letters: accents are dropped, everything else separates words."""
    import unicodedata

    table = np.zeros(256, np.int32)
    for code in range(256):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        table[code] = ord(base) - ord("a") + 1 if "a" <= base <= "z" else 0
    return table


_FOLD = _folding()


def letter_codes(text: str | None) -> np.ndarray:
    """The text as letters 1 to 26, with one 0 between words and at both ends."""
    codes = _FOLD[np.frombuffer(f" {text or ''} ".encode("latin-1", "replace"), np.uint8)]
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


def _ngram_codes(codes: np.ndarray) -> np.ndarray:
    size = max(0, len(codes) - ORDER + 1)
    return sum((codes[i : i + size] * LETTERS ** (ORDER - 1 - i) for i in range(ORDER)), np.zeros(size, np.int32))


class LetterModel:
    """How likely a letter follows the three before it."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(-1, LETTERS).astype(np.float64)
        # Unseen contexts fall back on how common a letter is at all.
        common = (counts.sum(axis=0) + 1) / (counts.sum() + LETTERS)
        self.costs = -np.log((counts + 2 * common) / (counts.sum(axis=1, keepdims=True) + 2)).astype(np.float32)

    def stutters(self, word: str) -> bool:
        """Whether a letter is doubled where the corpus hardly ever doubles it."""
        for pair in DOUBLE.finditer(word):
            at = 0
            for x in word[max(0, pair.end() - ORDER) : pair.end() - 1]:
                at = at * LETTERS + (int(_FOLD[ord(x)]) if ord(x) < 256 else 0)
            code = int(_FOLD[ord(pair[1])]) if ord(pair[1]) < 256 else 0
            if code and self.costs[at, code] > RARE or word[pair.end() : pair.end() + 1] == pair[1]:
                return True
        return False

    def restore(self, word: str, channel_cost: float) -> str:
        """The likeliest spelling behind a disguised word."""
        lattice: list[list[tuple[str, float]]] = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            letter, times = run[1], len(run[0])
            readings = [(letter, 0.0)] if letter.isalpha() else [(x, channel_cost) for x in LOOKS_LIKE.get(letter, "")]
            if not readings:
                continue
            once = [(x, c) for x, c in readings]
            twice = [(x + x, 2 * c) for x, c in readings] if times > 1 else []
            lattice.append(once + twice)
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for readings in lattice:
            nodes: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, path) in best.items():
                for letters, extra in readings:
                    at, total = context, cost + extra
                    for x in letters:
                        code = int(_FOLD[ord(x)]) if ord(x) < 256 else 0
                        total += float(self.costs[at, code])
                        at = (at * LETTERS + code) % LETTERS ** (ORDER - 1)
                    if at not in nodes or total < nodes[at][0]:
                        nodes[at] = (total, (path, letters))
            best = nodes
        _, path = min(((cost + float(self.costs[at, 0]), path) for at, (cost, path) in best.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, last = path
            letters.append(last)
        return "".join(reversed(letters))


def letter_model(texts: DataFrame) -> LetterModel:
    """Count letter sequences over all of ``texts(text)``; the table's size is fixed by the alphabet."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LETTERS**ORDER, np.int64)
        for batch in batches:
            held, size = [], 0
            for text in batch["text"]:
                held.append(_ngram_codes(letter_codes(text)))
                size += len(held[-1])
                if size > 1_000_000:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts))
                    held, size = [], 0
            if held:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"code": seen, "times": counts[seen]})

    found = texts.select("text").mapInPandas(count, "code int, times long").groupBy("code").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(LETTERS**ORDER, np.int64)
    counts[found["code"].to_numpy(np.int64)] = found["times"].to_numpy(np.int64)
    return LetterModel(counts)


class Restorer:
    """Distinct words of a text, disguised ones restored."""

    def __init__(self, model: LetterModel, channel_cost: float):
        self.model = model
        self.restore = lru_cache(WORDS_KEPT)(lambda word: model.restore(word, channel_cost))
        self.steady = lru_cache(WORDS_KEPT)(lambda word: model.restore(word, channel_cost) if model.stutters(word) else word)

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        words = set(WORD.findall(text))
        for token in set(text.split()):
            if token.isalpha():
                continue
            token = token.rstrip(EDGES).lstrip(EDGES)
            if token.isalpha() or not any(c.isalpha() for c in token):
                continue
            if SPLIT.fullmatch(token):
                words.add(self.restore(re.sub(r"[._\-]", "", token)))
            elif not token.isalnum() or any(c.isdigit() for c in token):
                words.update(self.restore(part) for part in re.findall(r"[\w$@!|+*]+", token) if not part.isalpha())
        words.update(self.restore(m[0].replace(" ", "")) for m in SPACED.finditer(text) if any(map(str.isalpha, m[0])))
        words.update([self.steady(w) for w in words])
        words.discard("")
        return words


def _features(word: str, prefixes: tuple[int, ...]) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in prefixes if len(word) > n)]


def copy_marks(text: str | None, marks: int = 4) -> list[int]:
    """A few minimal hashes of a text's three-word shingles; near copies share some of them."""
    words = (text or "").split()
    shingles = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    hashes = np.fromiter((zlib.crc32(s.encode("utf-8", "replace")) for s in shingles), np.uint64, len(shingles))
    return [int((hashes * np.uint64(2 * n + 0x9E3779B1) % np.uint64(0xFFFFFFFB)).min()) for n in range(marks)]


def one_of_each(rows: list[tuple[str, int, list[int]]]) -> list[tuple[str, int]]:
    """Leave one of the rows ``(words, label, marks)`` that share a mark with each other."""
    kept, seen = [], set()
    for words, label, marks in rows:
        own = set(enumerate(marks))
        if seen.isdisjoint(own):
            kept.append((words, label))
        seen |= own
    return kept


def learn_features(texts: list[tuple[str, int]], options: ToxicityOptions) -> tuple[dict[str, float], float]:
    """Toxic words and word beginnings, with the share of the texts holding them that is toxic.

    ``texts`` are ``(space-joined distinct words, label)``, without near copies: else the
    words that merely accompany a toxic one would seem toxic too.  The second result
    is the share of toxic texts among those without any feature.
    """
    features = lambda words: {f for w in words.split() for f in _features(w, options.prefixes)}
    toxic = [features(words) for words, label in texts if label]
    times = Counter(f for found in toxic for f in found)
    times = {f: n for f, n in times.items() if n >= options.least_texts}
    clean: Counter[str] = Counter()
    for words, label in texts:
        if not label:
            clean.update(f for f in features(words) if f in times)
    weights = {f: n / (n + clean[f] + options.prior_texts) for f, n in times.items() if n >= options.least_precision * (n + clean[f])}
    unexplained = sum(found.isdisjoint(weights) for found in toxic)
    return weights, (unexplained + 0.5) / (len(texts) - len(toxic) + unexplained + 1)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, options: ToxicityOptions = ToxicityOptions()) -> Column:
    """Column with the toxicity (0 to 1) of ``docs.text``, see ``learned_scores``; 0.5 if nothing could be learned."""
    scores = learned_scores(docs, labelled, options)
    return F.lit(0.5) if scores is None else scores


def learned_scores(docs: DataFrame, labelled: DataFrame, options: ToxicityOptions = ToxicityOptions()) -> Column | None:
    """Column with the toxicity (0 to 1) of ``docs.text``, or None if no label belongs to a document.

    ``labelled(doc_id, toxic)`` names the documents to learn from; about
    ``max_training_rows`` of them at most, chosen by their ids' hash, are used.  The
    language model is counted over all of ``docs``.  Scores use the text alone.

    Null and empty texts get the share of toxic texts among those without a telling
    word.  Null labels, and labels of no document, are ignored.
    """
    labelled = labelled.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = labelled.count()
    if not rows:
        return None
    steps = 1_000_000
    kept = min(steps, options.max_training_rows * steps // rows)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < kept)
    model, cost = letter_model(docs), options.channel_cost

    @F.pandas_udf("words string, marks array<long>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model, cost)
        for texts in batches:
            yield pd.DataFrame({"words": [" ".join(sorted(restorer.words(t))) for t in texts], "marks": [copy_marks(t) for t in texts]})

    training = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # max_training_rows rows
    found = training.select(evidence("text").alias("e"), "toxic", "doc_id").select("e.words", "toxic", "e.marks", "doc_id").toPandas()
    if found.empty:
        return None
    found = found.sort_values("doc_id")
    weights, rest = learn_features(one_of_each(list(zip(found["words"], found["toxic"], found["marks"], strict=True))), options)
    misses = {f: math.log1p(-w) for f, w in weights.items()}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model, cost)
        missed = lru_cache(WORDS_KEPT)(lambda word: min(misses.get(f, 0.0) for f in _features(word, options.prefixes)))
        for texts in batches:
            yield pd.Series([1 - (1 - rest) * math.exp(math.fsum(map(missed, restorer.words(t)))) for t in texts], dtype="float64")

    return score(docs["text"])
