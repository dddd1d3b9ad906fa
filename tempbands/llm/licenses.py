"""License scan with a positional index of rare words.

The wording of common licenses is indexed by word, with each word's positions in
it.  How rare the words are is counted over the whole corpus.  A text looks up the
rarest license words it holds; where several of them keep the same distance from
each other as in a license's wording, the wording is aligned there, and it counts
if its mandatory phrase stands at the aligned place and is no part of a longer one:
"cc by nc" does not count as "cc by".
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# How the terms of Creative Commons licenses are spelled.
CC_TERMS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "no derivatives", "noderivs"),
}


def _creative_commons() -> Iterator[tuple[str, str, str]]:
    """Short notices, full names and addresses of the Creative Commons licenses."""
    yield "cc", "licensed under a creative commons license", "creative commons"
    yield "cc0", "cc0 1 0 universal", "cc0 1 0"
    yield "cc0", "licensed under cc0", "cc0"
    for terms in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        label, short = "-".join(["cc-by", *terms]), " ".join(["by", *terms])
        for before in ("licensed under", "licensed under a", "licensed under the"):
            yield label, f"{before} cc {short}", f"cc {short}"
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            yield label, f"cc {short} {version}", f"cc {short}"
        yield label, f"creativecommons org licenses {short}", f"licenses {short}"
        for spelled in product(*(CC_TERMS[term] for term in terms)):
            name = " ".join(["creative commons attribution", *spelled])
            yield label, f"licensed under a {name}", name


# Characteristic sentences of public licenses: label, wording, mandatory phrase.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
     " with the license", "you may not use this file except in compliance"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
     " public license as published by the free software foundation", "free software you can redistribute it"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
     " the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
     " granted", "permission to use copy modify and or distribute"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published"
     " by the free software foundation", "gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published"
     " by the free software foundation", "gnu affero general public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
     "eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *((name, f"licensed under {the}{name}", name) for name in ("lgpl", "agpl", "epl") for the in ("", "the ")),
    *_creative_commons(),
)

_KEEP = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)

FOUND = (
    "n_words long, n_base long, first_word long, last_word long,"
    " base_labels array<string>, labels array<string>, score double"
)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


@dataclass
class LicenseIndex:
    """Postings of the templates' words, and how rare each word is in the corpus."""

    rarity: dict[bytes, float]
    rare_words: int = 8  # looked up per text
    least_aligned: int = 3
    postings: dict[bytes, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    wordings: list[list[bytes]] = field(default_factory=list)

    def __post_init__(self):
        for n, (_, wording, _) in enumerate(TEMPLATES):
            self.wordings.append(wording.encode().split())
            for at, word in enumerate(self.wordings[-1]):
                self.postings[word].append((n, at))
        self.postings = dict(self.postings)
        self.mandatory = [phrase.encode().split() for _, _, phrase in TEMPLATES]
        self.phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]

    def named(self, words: list[bytes], last_words: dict[bytes, list[int]]) -> list[tuple[int, str]]:
        """Every place where a license is named, and its label."""
        return [
            (at - len(phrase) + 1, label)
            for phrase, label in self.phrases
            for at in last_words.get(phrase[-1], ())
            if at >= len(phrase) - 1 and words[at - len(phrase) + 1 : at + 1] == phrase
        ]

    def worded(self, words: list[bytes], places: dict[bytes, list[int]]) -> dict[str, float]:
        """Licenses whose wording the text holds, with the share of it that is there."""
        rarest = sorted(places, key=lambda w: (-self.rarity.get(w, 0.0), w))
        votes: dict[int, Counter[int]] = defaultdict(Counter)
        for n, phrase in enumerate(self.mandatory):
            if not all(word in places for word in phrase):
                continue
            own = [w for w in rarest if any(t == n for t, _ in self.postings[w])][: self.rare_words]
            for word in own:
                for template, offset in self.postings[word]:
                    if template == n:
                        votes[n].update(at - offset for at in places[word])
        hits: list[tuple[int, int, str, float]] = []  # where the phrase begins and ends, label, share
        for n, starts in votes.items():
            phrase, wording = self.mandatory[n], self.wordings[n]
            phrase_at = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
            for start, aligned in starts.items():
                if aligned >= self.least_aligned and start + phrase_at >= 0 and words[start + phrase_at : start + phrase_at + len(phrase)] == phrase:
                    there = words[max(0, start) : start + len(wording)]
                    same = sum(a == b for a, b in zip(there, wording[max(0, -start) :], strict=False))
                    hits.append((start + phrase_at, start + phrase_at + len(phrase), TEMPLATES[n][0], same / len(wording)))
        found: dict[str, float] = {}
        longest = (0, 0)  # the phrase that reaches furthest so far
        for begin, end, label, share in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
            if end > longest[1] or (begin, end) == longest:
                longest = (begin, end)
                found[label] = max(found.get(label, 0.0), share)
        return found

    def scan(self, text: str | None) -> tuple:
        """The columns of ``FOUND`` for one text."""
        words = words_of(text)
        known = self.postings.keys() & set(words)
        if not known:
            return len(words), 0, None, None, [], [], 0.0
        places: dict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in known:
                places[word].append(at)
        base = self.named(words, places)
        worded = self.worded(words, places)
        labels = sorted({label for _, label in base})
        first, last = (min(base)[0], max(base)[0]) if base else (None, None)
        score = max([0.5 * bool(base), *(0.5 + 0.5 * share for share in worded.values())])
        return len(words), len(base), first, last, labels, sorted({*labels, *worded}), score


def word_rarity(texts: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of the templates' words over all of ``texts(text)``."""
    vocabulary = sorted({w for _, wording, _ in TEMPLATES for w in wording.encode().split()})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows, known = Counter(), 0, set(vocabulary)
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                counts.update(known.intersection(words_of(text)))
        yield pd.DataFrame({"word": [w.decode() for w in counts] + [""], "texts": [*counts.values(), rows]})

    found = dict(texts.select("text").mapInPandas(count, "word string, texts long").groupBy("word").agg(F.sum("texts")).collect())
    total = found.get("", 0)
    return {w: math.log((total + 1) / (found.get(w.decode(), 0) + 1)) for w in vocabulary}


def license_mentions(texts: DataFrame) -> Column:
    """Column ``FOUND`` for ``texts.text``: licenses named or quoted in it.

    ``n_base`` counts the places where a license is named, ``first_word`` and
    ``last_word`` are the smallest and largest of them (words, from 0), ``labels``
    adds licenses whose wording is quoted.  ``score`` is 0 without any license, 0.5
    for a name alone and up to 1 for a full quotation.  Null and empty texts have no
    words and no license.
    """
    rarity = word_rarity(texts)

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(rarity)
        names = [column.split()[0] for column in FOUND.split(", ")]
        for batch in batches:
            found = pd.DataFrame([index.scan(t) for t in batch], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(texts["text"])
