"""Token-id shards compressed by Re-Pair, with random access to every document.

Re-Pair (Larsson and Moffat, "Offline dictionary-based compression", 1999) replaces the
most frequent pairs of neighbouring ids by new symbols, again and again. Here each round
replaces many frequent pairs at once, as array operations over the shard. Pairs never
span two documents, so any document can be expanded from its own symbols alone.

A shard table is Parquet with one row per shard: ``shard`` and ``doc_ids``, then
``symbol_ends`` and ``token_ends`` (running totals per document), ``rules`` (two symbols
each), ``rule_lengths`` (ids that a rule expands to), ``first_rule`` (smaller symbols are
ids) and ``symbols``. Arrays are little-endian: 64-bit for documents and running totals,
unsigned 32-bit for the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeweave.llm.tokens import gather, small_slices, word_encoder

SHARDS = (
    "shard long, doc_ids binary, symbol_ends binary, token_ends binary,"
    " rules binary, rule_lengths binary, first_rule long, symbols binary"
)
_SLOT_BITS = 20
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def replace_pairs(
    ids: np.ndarray, ends: np.ndarray, first_rule: int, rounds: int = 4, least: int = 24, most: int = 4096
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, their running totals per document (``ends``), rules and rule lengths.

    Each of at most ``rounds`` rounds turns the up to ``most`` pairs that occur ``least``
    times or more into rules. It stops early once a round shortens the shard by under 1 %.
    """
    symbols, ends = ids.astype(np.int64), ends.copy()
    rules, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    for _ in range(rounds):
        size, base = len(symbols), first_rule + len(rules)
        if size < 2:
            break
        pairs = symbols[:-1] * base + symbols[1:]
        pairs[ends[(ends > 0) & (ends < size)] - 1] = -1  # the next symbol is another document's
        found, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero((counts >= least) & (found >= 0))
        if len(often) > most:
            often = np.sort(often[np.argpartition(counts[often], -most)[-most:]])
        if not len(often):
            break
        chosen = found[often]
        table = np.zeros(1 << _SLOT_BITS, np.int32)
        table[_slots(chosen)] = np.arange(len(chosen))
        chosen = chosen[np.unique(table[_slots(chosen)])]  # one pair for each slot
        table[_slots(chosen)] = np.arange(len(chosen))
        rule = table[_slots(pairs)]
        hits = np.flatnonzero(chosen[rule] == pairs)
        # Of overlapping hits, every other one counts, from the left.
        breaks = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        run_start = np.repeat(breaks, np.diff(breaks, append=len(hits)))
        hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
        symbols[hits] = base + rule[hits]
        keep = np.ones(size, bool)
        keep[hits + 1] = False
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        symbols = symbols[keep]
        new = np.stack([chosen // base, chosen % base], axis=1)
        lengths = np.concatenate([lengths, _expansion(new, first_rule, lengths)])
        rules = np.concatenate([rules, new])
        if size - len(symbols) < 0.01 * size:
            break
    return symbols.astype(np.uint32), ends, rules.astype(np.uint32), lengths.astype(np.uint32)


def _slots(pairs: np.ndarray) -> np.ndarray:
    """Slots of a hash table for pairs of symbols."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def _expansion(pairs: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    known = np.concatenate([[1], lengths])
    return known[np.maximum(pairs - first_rule + 1, 0)].sum(axis=1)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for.

    Rules refer to earlier rules only. Each symbol's place in the output follows from the
    expansion lengths, so all symbols split in two at once, level by level.
    """
    symbols = symbols.astype(np.int64)
    sizes = np.concatenate([[1], lengths]).astype(np.int64)
    size_of = sizes[np.maximum(symbols - first_rule + 1, 0)]
    out = np.zeros(int(size_of.sum()), np.uint32)
    at = np.cumsum(size_of) - size_of
    while len(symbols):
        plain = symbols < first_rule
        out[at[plain]] = symbols[plain]
        at, pairs = at[~plain], rules[symbols[~plain] - first_rule].astype(np.int64)
        left = sizes[np.maximum(pairs[:, 0] - first_rule + 1, 0)]
        symbols, at = pairs.T.ravel(), np.concatenate([at, at + left])
    return out


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, spaces: str = "dropped", end_id: int = 2, n_ids: int = 1 << 16, shard_tokens: int = 1 << 21
) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``), each closed by ``end_id``, into a shard table.

    Documents lie in ascending ``doc_id`` order, within shards and from shard to shard.
    Null and empty texts are the end id alone; repeated documents are all kept; no documents
    give an empty table. Every id must be below ``n_ids``. A shard closes after
    ``shard_tokens`` ids; a longer document has one of its own.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer, spaces), TaskContext.get().partitionId() << 33
        docs_of, parts, counts = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal shard
            token_ends = np.cumsum(np.concatenate(counts))
            symbols, symbol_ends, rules, lengths = replace_pairs(np.concatenate(parts), token_ends, n_ids)
            payload = (np.concatenate(docs_of), symbol_ends, token_ends, rules, lengths)
            row = [shard, *(a.tobytes() for a in payload), n_ids, symbols.tobytes()]
            shard += 1
            for kept in (docs_of, parts, counts):
                kept.clear()
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], [c.split()[0] for c in SHARDS.split(",")])

        held = 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, part in small_slices(batch.column(1).fill_null("")):
                ids, sizes = encoder.encode(part)
                parts.append(np.insert(ids, np.cumsum(sizes), end_id))
                counts.append(sizes + 1)
                docs_of.append(doc_ids[first : first + len(part)])
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield close()
                    held = 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(path)


def read_documents(row: dict, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one shard row: document ids, ids before each in the shard, their counts, flat ids.

    ``wanted`` holds positions of documents in the shard; only those are expanded.
    """
    docs = np.frombuffer(row["doc_ids"], np.int64)
    symbol_ends, token_ends = (np.frombuffer(row[k], np.int64) for k in ("symbol_ends", "token_ends"))
    symbols, rules, lengths = (np.frombuffer(row[k], np.uint32) for k in ("symbols", "rules", "rule_lengths"))
    starts, counts = token_ends - np.diff(token_ends, prepend=0), np.diff(token_ends, prepend=0)
    if wanted is not None:
        sizes = np.diff(symbol_ends, prepend=0)
        symbols = gather(symbols, (symbol_ends - sizes)[wanted], sizes[wanted])
        docs, starts, counts = docs[wanted], starts[wanted], counts[wanted]
    return docs, starts, counts, expand(symbols, rules.reshape(-1, 2), lengths, row["first_rule"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a shard table: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                docs, starts, counts, ids = read_documents(row)
                ends = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(starts + row["_before"]), pa.array(counts), binary],
                    [c.split()[0] for c in DOCUMENTS.split(",")],
                )

    shards = spark.read.schema(SHARDS).parquet(path)
    # One short row per shard, so ordering all of them in one task is cheap.
    last = F.hex(F.expr("right(token_ends, 8)"))  # little-endian
    last = F.concat(*(last.substr(at, 2) for at in range(15, 0, -2)))
    totals = shards.select("shard", F.conv(last, 16, 10).cast("long").alias("_tokens"))
    before = F.sum("_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    return shards.join(totals, "shard").mapInArrow(documents, DOCUMENTS)
