"""Exact SentencePiece encoding of texts of any length, in parallel chunks.

A byte-pair segmentation is the only way to cut a text into pieces such that every two
neighbours are stable: encoding their joint text gives the two back. So the segmentation
is a best path in the lattice of pieces, where a step scores 0 between stable neighbours
and minus infinity between others. Best paths compose as max-plus matrices, which lets a
giant document be split:

1. each chunk gives a matrix from the piece that crosses its start to the piece that
   crosses its end;
2. the matrices of a document are combined, associatively, to the piece at each border;
3. each chunk is traced back on its own between its known border pieces.

No piece goes on past the end of a word, so in a chunk only the text up to the first word
start and after the last depends on the borders. Between them the library does the work,
as it does for all shorter texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.storage import stored
from timeweave.llm.tokens import slices, small_slices

SPACE = "▁"
#: Bytes of text that are encoded or decoded at once.
SLICE = 1 << 20
_WORD_START = re.compile(f"[^{SPACE}](?={SPACE})")
_CHUNKS = "row long, doc_id long, chunk int, start int, until int, part string"
#: A border state: a piece and how many of its characters lie before the border.
State = tuple[str, int]


class PieceLattice:
    """Pieces of a byte-pair SentencePiece model and which of them are stable neighbours."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        n = self.model.get_piece_size()
        ordinary = (i for i in range(n) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)))
        self.ids = {self.model.id_to_piece(i): i for i in ordinary}
        self.score = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self._stable: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair segmentation: the best-scored neighbours merge first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            score, at = max(scored)
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def stable(self, a: str, b: str) -> bool:
        """Whether ``b`` may follow ``a``. At the start of a text ``a`` is empty."""
        known = self._stable.get((a, b))
        if known is None:
            if len(self._stable) > 1_000_000:
                self._stable.clear()
            known = self._stable[a, b] = self.merge(a + b) == ([a, b] if a else [b])
        return known

    def starting_at(self, text: str, at: int) -> list[str]:
        """Pieces that begin at a position; a character without a piece stands for itself."""
        found = [text[at : at + n] for n in range(2, min(self.longest, len(text) - at) + 1) if text[at : at + n] in self.ids]
        return [text[at], *found]

    def walk(self, text: str, start: int, end: int, entry: State) -> dict[State, tuple[str, ...]]:
        """Paths from ``entry`` at ``start`` over ``end``: each state there with its pieces.

        Only pieces that begin in ``start..end`` are listed. Every position has one best
        path at most, so nothing else need be remembered.
        """
        at = start + len(entry[0]) - entry[1]
        if at >= end:
            return {(entry[0], entry[1] + end - start): ()}
        last, found = {at: (entry[0], 0)}, {}
        for place in range(at, end):
            if place not in last:
                continue
            for piece in self.starting_at(text, place):
                if self.stable(last[place][0], piece):
                    if place + len(piece) >= end:
                        found[piece, end - place] = place
                    else:
                        last[place + len(piece)] = (piece, place)
        paths = {}
        for state, place in found.items():
            path = [state[0]]
            while place > at:
                piece, place = last[place]
                path.append(piece)
            paths[state] = tuple(reversed(path))
        return paths

    def crossings(self, text: str, border: int) -> list[State]:
        """Pieces that could cover the character before ``border``: the border's states."""
        if border == 0:
            return [("", 0)]
        starts = range(max(0, border - self.longest), border)
        return [(p, border - at) for at in starts for p in self.starting_at(text, at) if at + len(p) >= border]

    def piece_ids(self, pieces: Iterable[str]) -> list[int]:
        """Ids of pieces; characters without one become their bytes."""
        found: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]
        return found


@lru_cache(maxsize=1)
def lattice(model_file: str) -> PieceLattice:
    """The worker's lattice for a model file."""
    return PieceLattice(model_file)


def _inner(text: str, start: int, end: int) -> tuple[int, int]:
    """First and last word start from ``start`` to before ``end``; ``(end, end)`` if none."""
    starts = [m.start() + 1 for m in _WORD_START.finditer(text, max(0, start - 1), end)]
    return (starts[0], starts[-1]) if starts else (end, end)


def transfer(pieces: PieceLattice, text: str, start: int, end: int) -> np.ndarray:
    """Max-plus matrix of a chunk: 0 where a path leads from a state at ``start`` to one at
    ``end``, minus infinity elsewhere."""
    entries, exits = pieces.crossings(text, start), pieces.crossings(text, end)
    matrix = np.full((len(entries), len(exits)), -np.inf)
    first, last = _inner(text, start, end)
    tail = pieces.walk(text, last, end, ("", 0)) if first < end else {}
    for i, entry in enumerate(entries):
        if first < end and start + len(entry[0]) - entry[1] <= first:
            whole = any(len(p) == n for p, n in pieces.walk(text, start, first, entry))
            reached = tail if whole else {}
        else:
            reached = pieces.walk(text, start, end, entry)
        for j, leave in enumerate(exits):
            if leave in reached:
                matrix[i, j] = 0.0
    return matrix


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores through both chunks. Associative."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state that the best path takes at each border, from the chunks' matrices.

    The last border is the text's end, where the piece has to end as well.
    """
    after = [np.zeros((matrices[-1].shape[1], 1))]
    for matrix in reversed(matrices):
        after.append(combine(matrix, after[-1]))
    after.reverse()
    states, at = [0], 0
    for matrix, rest in zip(matrices, after[1:], strict=True):
        at = int(np.argmax(matrix[at] + rest[:, 0]))
        states.append(at)
    return states


def trace_back(pieces: PieceLattice, text: str, start: int, end: int, entry: int, leave: int) -> list[int]:
    """Ids of a chunk's pieces, between known states at its borders."""
    state, goal = pieces.crossings(text, start)[entry], pieces.crossings(text, end)[leave]
    first, last = _inner(text, start, end)
    if first >= end or start + len(state[0]) - state[1] > first:
        return pieces.piece_ids(pieces.walk(text, start, end, state)[goal])
    head = next(path for (p, n), path in pieces.walk(text, start, first, state).items() if len(p) == n)
    middle = pieces.model.encode(text[first + 1 : last].replace(SPACE, " ")) if last > first else []
    tail = pieces.walk(text, last, end, ("", 0))[goal]
    return pieces.piece_ids(head) + middle + pieces.piece_ids(tail)


def encode(docs: DataFrame, model_file: str, chunk_chars: int = 1 << 16) -> DataFrame:
    """``doc_id`` and the SentencePiece ``ids`` (array) of every text of ``docs``.

    The ids are those of the library for the whole text. Texts over ``chunk_chars``
    characters are encoded in chunks, by as many tasks as there are. Null and empty texts
    have no ids. Repeated rows stay; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in small_slices(batch.column(1), SLICE):
                ids = lattice(model_file).model.encode(texts.to_pylist(), num_threads=1)
                docs_of = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([docs_of, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, task, row = lattice(model_file), TaskContext.get().partitionId() << 33, -1
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                text, row = SPACE + text.replace(" ", SPACE), row + 1
                for chunk, start in enumerate(range(0, len(text), chunk_chars)):
                    low, end = max(0, start - pieces.longest), min(len(text), start + chunk_chars)
                    part = text[low : end + pieces.longest]
                    yield pd.DataFrame([(task + row, doc, chunk, start - low, end - low, part)], columns=_names(_CHUNKS))

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(lattice(model_file), t, s, e) for t, s, e in zip(batch["part"], batch["start"], batch["until"], strict=True)]
            yield batch[["row", "chunk"]].assign(width=[m.shape[1] for m in found], scores=[m.ravel() for m in found])

    def borders(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        states = border_states([np.reshape(m, (-1, w)) for m, w in zip(chunks["scores"], chunks["width"], strict=True)])
        return chunks[["row", "chunk"]].assign(entry=states[:-1], leave=states[1:])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            args = zip(*(batch[c] for c in ("part", "start", "until", "entry", "leave")), strict=True)
            yield batch[["row", "doc_id", "chunk"]].assign(ids=[trace_back(lattice(model_file), *a) for a in args])

    short = docs.where(F.length("text") <= chunk_chars).mapInArrow(whole, "doc_id long, ids array<int>")
    chunks = stored(docs.where(F.length("text") > chunk_chars).mapInPandas(cut, _CHUNKS), "text-chunks")
    # A document's matrices are a few hundred numbers per chunk, so one task can combine them.
    states = chunks.mapInPandas(matrices, "row long, chunk int, width int, scores array<double>")
    states = states.groupBy("row").applyInPandas(borders, "row long, chunk int, entry int, leave int")
    traced = chunks.join(states, ["row", "chunk"]).mapInPandas(trace, "row long, doc_id long, chunk int, ids array<int>")
    joined = traced.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("found"))
    return short.unionByName(joined.select("doc_id", F.flatten("found.ids").alias("ids")))


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(",")]


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for at, until in slices(sizes, SLICE // 4):
                part = batch.slice(at, until - at)
                texts = lattice(model_file).model.decode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
