"""Alignment of two vocabularies against the libraries' own encoders and a search over all overlaps."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tempbands.llm.alignment import align, align_vocabularies
from tempbands.llm.tokens import PIECE_FILE, VOCABULARY_FILE, PieceEncoder, TokenEncoder, piece_model, vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
BYTES.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_FILE))
CACHED = PieceEncoder(piece_model(), cached_words=5)
PLAIN = vocabulary()._replace(special=())


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from(" \n\tab1.,'sé !　²▁😀"), max_size=30))
def test_cached_pieces_equal_the_library(text):
    assert np.frombuffer(CACHED.encode(text), "<u4").tolist() == PIECES.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 30), st.data())
def test_groups_end_where_both_sides_end(size, data):
    cut = lambda: np.array(sorted({*data.draw(st.sets(st.integers(1, size))), size}))
    a, b = cut(), cut()
    found = align(a, b)
    common = sorted(set(a) & set(b))
    for ends, group in ((a, found.group_a), (b, found.group_b)):
        assert [b[g] for g in group] == [next(c for c in common if c >= e) for e in ends]
    begins = lambda ends: [0, *ends[:-1]]
    overlaps = [(i, j) for i, (s, e) in enumerate(zip(begins(a), a)) for j, (t, f) in enumerate(zip(begins(b), b)) if s < f and t < e]
    assert list(zip(found.linked_a, found.linked_b)) == overlaps


def plain_rows(texts):
    """The same result by looping over bytes and links; ids are looked up in the vocabularies' own tables."""
    a_bytes, b_bytes = TokenEncoder(PLAIN).token_bytes(), PieceEncoder(piece_model()).token_bytes()
    documents, counts = [], Counter()
    for text in texts:
        a = BYTES.encode(" " + text, add_special_tokens=False).ids if text else []
        b = PIECES.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            a, b = [], []
        owner = lambda ids, table: [n for n, i in enumerate(ids) for _ in table[i]]
        links = sorted(set(zip(owner(a, a_bytes), owner(b, b_bytes))))
        groups, last = [], (-1, -1)
        for i, j in links:
            if i > last[0] and j > last[1]:
                groups.append((set(), set()))
            groups[-1][0].add(i), groups[-1][1].add(j)
            last = max(last[0], i), max(last[1], j)
        links = [(a[i], b[j]) for i, j in links]
        counts.update(links)
        shown = ";".join("|".join(",".join(str(ids[n]) for n in sorted(side)) for ids, side in zip((a, b), g)) for g in groups)
        documents.append((len(a), len(b), len(groups), links, hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, g, len(k), sum(counts[x] == most[x[1]] for x in k), sum(counts[x] for x in k), d) for n_a, n_b, g, k, d in documents]


@pytest.mark.parametrize("pairs_at_once", [7, 10**6])
def test_documents_equal_the_plain_version(spark, pairs_at_once):
    # Made up for the test: odd spacing, other scripts, a marker that one vocabulary cannot give back.
    texts = ["", None, "a", " ", "  two  spaces ", "unbelievable tokenization", "naïve é  ü 東京 😀\n", "<|endoftext|> </s>", "a▁b", "and then, then and " * 50, "unbelievable tokenization"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 0)], "doc_id long, text string, block int").repartition(3)
    rows = align_vocabularies(docs, PLAIN, piece_model(), pairs_at_once=pairs_at_once).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == 12 and [found[i] for i in [*range(11), None]] == plain_rows([*texts, "a"])
    assert align_vocabularies(docs.where("false"), PLAIN, piece_model()).count() == 0
