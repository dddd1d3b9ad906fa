"""Packed token-id matrices for training, ready to be read without a tokenizer.

Documents are encoded, cut losslessly where they exceed the row length, and packed
by best-fit decreasing: the longest piece first, each into the fullest row that
still takes it.  That row is found by a segment tree over the rows' free room.
Every task packs its own documents, in blocks of bounded size, so nothing is
shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.llm.tokens import Vocabulary, encoder

ROW_TOKENS = 2048
BLOCK_TOKENS = 2_000_000

SCHEMA = (
    "matrix_id long, row int, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)


class RoomTree:
    """Segment tree over free room: which room of at least ``n`` is the smallest in use?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node //= 2

    def smallest(self, least: int) -> int | None:
        """The smallest room in use that is ``least`` or more."""
        node = least + self.leaves
        if self.counts[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:  # next subtree to the right
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece indexes, packed by best-fit decreasing."""
    tree, rows, by_room = RoomTree(capacity), [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.smallest(lengths[i])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.change(room, -1)
        rows[row].append(i)
        by_room.setdefault(room - lengths[i], []).append(row)
        tree.change(room - lengths[i], 1)
    return rows


def _matrix(pieces: list[tuple[int | None, int, np.ndarray]], row_tokens: int, pad_id: int, matrix_id: int) -> pd.DataFrame:
    """One matrix: ``pieces`` are ``(document, start, ids)``."""
    out = []
    for n, members in enumerate(best_fit_rows([len(p[2]) for p in pieces], row_tokens)):
        segments = [pieces[i] for i in members]
        lengths = [len(s[2]) for s in segments]
        ids, positions = np.full(row_tokens, pad_id, "<u4"), np.zeros(row_tokens, "<u4")
        ends = np.cumsum([0, *lengths])
        ids[: ends[-1]] = np.concatenate([s[2] for s in segments])
        positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        out.append((matrix_id, n, int(ends[-1]), ids.tobytes(), positions.tobytes(), ends.tolist(), [s[0] for s in segments], [s[1] for s in segments]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def token_matrices(
    docs: DataFrame,
    tokenizer: Vocabulary,
    row_tokens: int = ROW_TOKENS,
    end_id: int = 2,
    pad_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all documents as rows of packed token-id matrices.

    Returns per matrix row: ``matrix_id, row``, ``n_tokens`` without padding,
    ``input_ids`` and ``position_ids`` (``row_tokens`` little-endian unsigned 32-bit
    integers each; positions start again at 0 with every segment), ``cu_seqlens``
    (cumulative segment lengths from 0), and per segment its document's id
    (``doc_ids``) and the number of that document's tokens before it (``starts``).
    Joining a document's segments by ``starts`` gives its ids back, then ``end_id``.

    A null text counts as empty and is kept as its end id alone.  Null and repeated
    ids are written row by row; other columns are ignored; no documents, no rows.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        matrix_id, pieces, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.concatenate([np.frombuffer(encode(text or ""), "<u4"), end])
                for start in range(0, len(ids), row_tokens):
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), start, ids[start : start + row_tokens]))
                held += len(ids)
                if held >= block_tokens:
                    yield _matrix(pieces, row_tokens, pad_id, matrix_id)
                    matrix_id, pieces, held = matrix_id + 1, [], 0
        if pieces:
            yield _matrix(pieces, row_tokens, pad_id, matrix_id)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInPandas(write, SCHEMA)
