"""Similarity digests of documents from their statistically improbable byte windows.

After Roussev, "Data fingerprinting with similarity digests" (2010). Every window of 64
bytes gets the entropy of its bytes. A corpus-wide count says how rare each entropy class
is; of neighbouring windows the rarest is preferred, and windows preferred often enough
become features. Features go into a chain of small Bloom filters, a new one whenever the
last is full. Two digests are compared by the overlap of their filters' bits, scaled so
that unrelated texts get 0 and equal texts 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.shingles import slice_hashes

WINDOW = 64
#: Neighbouring windows among which the rarest is preferred, and how often a window has to
#: be preferred to become a feature.
RUN, POPULAR = 64, 16
CLASSES = 1024
FILTER_BITS, FILTER_BYTES, FILTER_FEATURES, HASHES = 2048, 256, 160, 5

#: n log2 n for the n equal bytes of a window, in whole numbers so that sums are exact, and
#: what one byte more adds to it.
_SCALE = 1 << 32
_REPEATS = np.rint(_SCALE * np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))).astype(np.int64)
_STEP = np.diff(_REPEATS, prepend=0)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """For each full window of ``data`` (bytes), its entropy on a scale below ``CLASSES``.

    The entropy changes from window to window only by the byte that leaves and the one
    that enters, so one pass over 63 shifted comparisons gives all of them.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = data[:-shift] == data[shift:]
        ahead[:-shift] += same
        behind[shift:] += same
    first = _REPEATS[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[: n - 1]]
    repeats = first + np.concatenate([[0], np.cumsum(change)])
    share = 1 - repeats / _REPEATS[WINDOW]
    return np.clip(np.rint(share * (CLASSES - 1)), 0, CLASSES - 1).astype(np.int64)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class over all windows of ``docs.text``: 0 is the rarest.

    Classes that no window has rank first, in class order. Only the counts of the
    ``CLASSES`` classes reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(entropy_classes(_bytes(text.as_py())), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], ["class", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n"))
    seen = dict(counts.collect())
    order = np.argsort([seen.get(c, 0) for c in range(CLASSES)], kind="stable")
    return np.argsort(order)


def features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """64-bit hashes of the improbable windows of ``data``, in text order.

    A text too short for a feature is a feature as a whole; an empty one has none.
    """
    rank = ranks[entropy_classes(data)]
    n = len(rank)
    chosen = np.zeros(0, np.int64)
    if n >= RUN:
        # Lowest rank of each run of windows, the leftmost of equals: doubling shifts.
        key = rank * (1 << 40) + np.arange(n)
        width = 1
        while width < RUN:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        chosen = np.flatnonzero(np.bincount(key & ((1 << 40) - 1), minlength=n) >= POPULAR)
    if not len(chosen):
        chosen, size = np.zeros(min(1, len(data)), np.int64), len(data)
    else:
        size = WINDOW
    return slice_hashes(data, chosen, chosen + size)


def digest(text: str | None, ranks: np.ndarray) -> bytes:
    """The chained Bloom filters of a text, ``FILTER_BYTES`` each; none for an empty text."""
    hashes = features(_bytes(text), ranks)
    filters = -(-len(hashes) // FILTER_FEATURES)
    bits = np.zeros((filters, FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(bits, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter chain is matched with its best partner in the other. Shared
    bits count beyond those that two unrelated filters of such fill share by chance. The
    mean is weighted by the filters' set bits. Two empty digests are alike, an empty and
    a filled one are not.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b)), key=len)
    set_one, set_other = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other))
    best, weight = 0.0, 0
    for filled, bits in zip(set_one, one, strict=True):
        shared = np.bitwise_count(bits & other).sum(axis=1, dtype=np.int64)
        chance = filled * set_other / FILTER_BITS
        room = np.maximum(np.minimum(filled, set_other) - chance, 1e-9)
        best += filled * float(np.clip((shared - chance) / room, 0, 1).max())
        weight += filled
    return best / weight


def fingerprints(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``docs`` with a binary ``fingerprint`` of ``text``: equal texts, equal fingerprints.

    A null text counts as empty and has an empty fingerprint. Repeated rows stay.
    """
    return docs.withColumn("fingerprint", F.pandas_udf(lambda t: t.map(lambda x: digest(x, ranks)), "binary")(F.col("text").cast("string")))


def with_next_document(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` in partitions of descending ``doc_id`` that each end with the next one's first row.

    That borrowed row is marked ``_extra``; the last partition borrows the very first row.
    So every document finds the next in its own partition, with a single shuffle.
    Documents without an id come last; those that share an id follow one another by text.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key"), "doc_id", F.col("text").cast("string"))
    cuts = F.percentile_approx("_key", [i / slices for i in range(1, slices + 1)])
    found = docs.agg(cuts.alias("cuts"), F.max("_key").alias("top")).first()
    starts = sorted({*(found.cuts or []), *([] if found.top is None else [found.top])}, reverse=True) or [0]
    firsts = F.array(*(F.lit(v).cast("long") for v in starts))
    at = F.size(F.filter(firsts, lambda v: v >= F.col("_key"))) - 1
    own = F.struct(at.alias("_slice"), F.lit(False).alias("_extra"))
    borrowed = F.struct(F.pmod(at - 1, F.lit(len(starts))).alias("_slice"), F.lit(True).alias("_extra"))
    places = F.when(F.array_contains(firsts, F.col("_key")), F.array(own, borrowed)).otherwise(F.array(own))
    placed = docs.select("_key", "doc_id", "text", F.inline(places))
    return placed.repartitionById(len(starts), F.col("_slice")).sortWithinPartitions("_extra", F.desc("_key"), "text").drop("_key", "_slice")


EDITS = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def edit_report(docs: DataFrame, ranks: np.ndarray, slices: int) -> DataFrame:
    """How digests tell an edited copy from another document, for every row of ``docs``.

    The edited copy has the last third of its characters replaced by the first as many (or
    all) of the next document's. One row per document: its length, both fingerprints, and
    the likeness of its own to the edited copy's and to the next document's.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, False
        for batch in batches:
            rows = []
            for doc, text, extra in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if done:
                    break
                text = text or ""
                mark = digest(text, ranks)
                if held is not None:
                    before, old, old_mark = held
                    third = len(old) // 3
                    edited = old[: len(old) - third] + text[:third]
                    new_mark = digest(edited, ranks)
                    rows.append((before, len(old), edited, old_mark, new_mark, likeness(old_mark, new_mark), likeness(old_mark, mark)))
                held, done = (doc, text, mark), extra
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64())
            names = [c.split()[0] for c in EDITS.split(",")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return with_next_document(docs, slices).select("doc_id", "text", "_extra").mapInArrow(compare, EDITS)
