"""Packing documents into fixed windows of tokens by the sum-of-squares rule.

Each document is cut into full windows and a rest. The rest goes into the open window
whose new fill level keeps the sum of squared counts of open windows per level smallest
(Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). The rule needs
only the array of counts per level, so documents are placed as they stream by. Every task
packs the documents it reads: nothing is shuffled, and a repeated task packs the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.tokens import small_slices, word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: One piece: document, first token there, tokens of the document, the piece's ids.
Piece = tuple[int, int, int, np.ndarray]


class LevelPacker:
    """Open windows by fill level; gives windows back as lists of pieces once full."""

    def __init__(self, window: int) -> None:
        self.window = window
        self._count = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = {}

    def _best_level(self, size: int) -> int:
        """Fill level to put ``size`` tokens on; 0 opens a window. Ties: the fullest."""
        levels = np.flatnonzero(self._count[: self.window - size + 1])
        after = self._count[levels + size]
        change = 2 * (after - self._count[levels]) + 2
        change[levels + size == self.window] -= 1  # a full window leaves the sum
        if len(levels):
            best = len(levels) - 1 - int(np.argmin(change[::-1]))
            if change[best] <= 2 * self._count[size] + 1:
                return int(levels[best])
        return 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Places a document and yields the windows that this fills."""
        total, full = len(ids), len(ids) // self.window * self.window
        for start in range(0, full, self.window):
            yield [(doc, start, total, ids[start : start + self.window])]
        if rest := total - full:
            level = self._best_level(rest)
            pieces = []
            if level:
                pieces = self._open[level].pop()
                self._count[level] -= 1
            pieces.append((doc, full, total, ids[full:]))
            if level + rest == self.window:
                yield pieces
            else:
                self._open.setdefault(level + rest, []).append(pieces)
                self._count[level + rest] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Joins what is left in open windows and cuts it anew: full windows first, then
        windows whose lengths are falling powers of two, which need no padding."""
        left = [p for level in sorted(self._open, reverse=True) for pieces in self._open[level] for p in pieces]
        self._open, self._count[:] = {}, 0
        remaining = sum(len(p[3]) for p in left)
        room, pieces = min(self.window, _power_below(remaining)), []
        for doc, start, total, ids in left:
            while len(ids):
                pieces.append((doc, start, total, ids[:room]))
                taken = len(pieces[-1][3])
                ids, start, room, remaining = ids[taken:], start + taken, room - taken, remaining - taken
                if not room:
                    yield pieces
                    room, pieces = (self.window if remaining >= self.window else _power_below(remaining)), []


def _power_below(n: int) -> int:
    return 1 << (n.bit_length() - 1) if n else 0


def pack(docs: DataFrame, tokenizer: str, spaces: str = "joined", end_id: int = 1, window: int = 2048) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) packed into windows of at most ``window`` tokens.

    One row per piece of a document: its place in the document (``start``, ``length``,
    ``doc_tokens``), its place in the output (``sequence_id``, ``offset``) and its ``ids``
    as little-endian unsigned 32-bit integers. Every document ends with ``end_id``; one with
    a null or empty text is that id alone. All windows are full or as long as a power of
    two, so no padding is needed. Repeated documents are packed each time; other columns
    are not read. No documents give no rows. ``window`` must be a power of two, or the
    last windows of a task may need padding.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer, spaces), LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows: Iterable[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc, start, total, ids in pieces:
                    yield doc, start, len(ids), total, sequence, offset, ids.tobytes()
                    offset += len(ids)
                sequence += 1

        for batch in batches:
            docs_of, texts = batch.column(0).to_pylist(), batch.column(1)
            for first, part in small_slices(texts.fill_null("")):
                ids, counts = encoder.encode(part)
                out, at = [], 0
                for doc, count in zip(docs_of[first : first + len(part)], counts.tolist(), strict=True):
                    out += rows(packer.add(doc, np.append(ids[at : at + count], np.uint32(end_id))))
                    at += count
                yield _batch(out)
        yield _batch(list(rows(packer.close())))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
