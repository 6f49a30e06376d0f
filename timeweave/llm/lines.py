"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Each distinct line gets MinHash values over its character shingles. Lines that agree on a
band of them are candidates, their exact Jaccard similarity decides, and a distributed
union-find joins what is alike. One line of every group stays: the first in the corpus.

Lines of a band are first compared with two others each, which links most groups. Where a
band still holds lines of several groups, all its pairs between groups are compared, block
by block. Texts of lines are only moved for candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.classes import linked_classes
from timeweave.llm.groups import Group, map_groups
from timeweave.llm.shingles import distinct, mix, run_hashes, slice_hashes
from timeweave.llm.storage import stored
from timeweave.llm.tokens import slices, small_slices

#: Bands and values per band. Lines with a similarity of 0.8 meet in one with 99.8 %.
BANDS, ROWS = 16, 5
#: Characters of lines that are compared with as many others in one task.
BLOCK = 1 << 17
#: Characters per shingle.
WIDTH = 7
#: Bytes of text that are split at once, and characters that are hashed at once. Hashing needs up
#: to a hundred bytes for each, and larger arrays are handed back to the system after every use.
AT_ONCE, HASHED = 1 << 17, 1 << 14


def split_lines(text: str) -> list[str]:
    """The lines of a text, compared without outer white space."""
    return [line.strip() for line in text.split("\n")]


def _characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all lines, and where each line starts and ends."""
    data = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return data, np.cumsum(sizes) - sizes, np.cumsum(sizes)


def line_hashes(lines: list[str]) -> np.ndarray:
    """64-bit hashes of whole lines; 0 for an empty one."""
    data, starts, ends = _characters(lines)
    return np.where(ends > starts, slice_hashes(data, starts, ends), np.uint64(0))


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every line's shingles, and the line of each. A short line is one shingle."""
    data, starts, ends = _characters(lines)
    counts = np.maximum(ends - starts - WIDTH + 1, 1)
    line = np.repeat(np.arange(len(lines)), counts)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero(ends - starts < WIDTH)
    runs = np.append(run_hashes(data, WIDTH), np.zeros(WIDTH, np.uint64))
    hashes = runs[np.arange(len(line)) + np.repeat(starts - first, counts)]
    hashes[first[short]] = slice_hashes(data, starts[short], ends[short])
    return hashes, line


def band_keys(lines: list[str]) -> np.ndarray:
    """One key per line and band; equal keys mark candidates.

    Every shingle falls into one of ``BANDS * ROWS`` bins by its hash, and each bin keeps its
    smallest value. Short lines count their shingles several times under fresh hashes, which
    leaves the similarity as it is and fills the bins.
    """
    steps = list(slices(np.fromiter(map(len, lines), np.int64, len(lines)), HASHED))
    if len(steps) > 1:
        return np.concatenate([band_keys(lines[at:until]) for at, until in steps])
    hashes, line = _shingles(lines)
    bins = BANDS * ROWS
    copies = np.clip(3 * bins // np.bincount(line, minlength=len(lines)), 1, None)[line]
    again = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    hashes = mix(np.repeat(hashes, copies) + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = np.uint64(0xFFFFFFFF)
    place = np.repeat(line * bins, copies).astype(np.uint64) + (((hashes & low) * np.uint64(bins)) >> np.uint64(32))
    ordered = np.sort((place << np.uint64(32)) | (hashes >> np.uint64(32)))
    filled = (ordered >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(filled, prepend=-1))
    values = np.zeros(len(lines) * bins, np.uint64)
    values[filled[first]] = (ordered[first] & low) + np.uint64(1)
    values = values.reshape(len(lines), BANDS, ROWS)
    keys = (values * np.arange(3, 2 * ROWS + 3, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def similarity(a: list[str], b: list[str]) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of each pair of lines."""
    n = len(a)
    if not n:
        return np.zeros(0)
    hashes, line = _shingles(a + b)
    # 40 bits of a hash tell a line's shingles apart, the rest of a word holds the pair.
    keys = ((line % n).astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    cut = int(np.searchsorted(line, n))
    one, other = distinct(keys[:cut]), distinct(keys[cut:])
    together = np.sort(np.concatenate([one, other]))
    pair = (together >> np.uint64(40)).astype(np.int64)
    both = np.bincount(pair[1:][together[1:] == together[:-1]], minlength=n)
    return both / (np.bincount(pair, minlength=n) - both)


def _distinct(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    lines = list({line for text in texts.to_pylist() for line in split_lines(text) if line})
    return lines, line_hashes(lines).view(np.int64)


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ``a`` and ``b``, in order."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _candidates(docs: DataFrame) -> DataFrame:
    """``a`` and ``b``: hashes of lines that share a band. Each line of a band's group is
    paired with the group's first and with the line before it. Groups of more than three
    lines have other pairs too: their lines come again as ``b``, with the band's key as ``a``
    and ``member`` set."""

    def bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in small_slices(batch.column(0), AT_ONCE):
                lines, hashes = _distinct(texts)
                if lines:
                    keys = band_keys(lines).view(np.int64).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(hashes, BANDS))], ["key", "line"])

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        key, line = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(key)
        again = key[order[1:]] == key[order[:-1]]
        order = order[np.append(again, False) | np.append(False, again)]  # most keys have one line
        key, line = _distinct_pairs(key[order], line[order])
        if not len(key):
            return
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(first, append=len(key))
        leader, large = np.repeat(line[first], sizes), np.repeat(sizes > 3, sizes)
        before = np.concatenate([line[:1], line[:-1]])
        before[first] = line[first]
        one, other = _distinct_pairs(np.concatenate([leader, before]), np.concatenate([line, line]))
        apart = one != other
        for a, b, member in ((one[apart], other[apart], False), (key[large], line[large], True)):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), member))], ["a", "b", "member"])

    keys = docs.select("text").mapInArrow(bands, "key long, line long")
    return keys.repartition("key").mapInArrow(pairs, "a long, b long, member boolean").distinct()


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` (hash) and ``content`` of the lines in ``wanted``, once each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in small_slices(batch.column(0), AT_ONCE):
                lines, hashes = _distinct(texts)
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(lines, pa.string())], ["line", "content"])

    found = docs.select("text").mapInArrow(run, "line long, content string")
    return found.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def _links_between(members: DataFrame, lines: DataFrame, least: float) -> DataFrame:
    """``a`` and ``b``: links that join the classes of lines within each band's group.

    ``members`` has ``key`` and ``line``, ``lines`` has ``line``, ``class`` and ``content``. The
    largest class of a group is not compared with itself, all other lines with the whole group.
    """
    placed = members.join(lines.select("line", "class", F.length("content").cast("long").alias("size")), "line")
    classes = placed.groupBy("key", "class").agg(F.sum("size").alias("size"), F.bit_xor(F.xxhash64("line")).alias("same"))
    groups = classes.groupBy("key").agg(
        F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("size"), F.bit_xor("same").alias("same"), F.count("*").alias("n")
    )
    # Lines that meet in several bands are compared once.
    groups = groups.where("n > 1").groupBy("same").agg(F.min(F.struct("key", "main", "size")).alias("group")).select("group.*")
    rest = F.floor((F.col("size") - F.col("main.size")) / BLOCK).cast("int")
    groups = groups.select("key", F.col("main.class").alias("main"), rest.alias("rest"), F.floor(F.col("size") / BLOCK).cast("int").alias("all"))
    rows = placed.select("key", "line").join(groups, "key").join(lines, "line")

    def side(mine: bool) -> DataFrame:
        own, other = ("rest", "all") if mine else ("all", "rest")
        block = F.pmod(F.xxhash64("line"), F.col(own) + 1).cast("int").alias(own)
        across = F.explode(F.sequence(F.lit(0), other)).alias(other)
        chosen = rows.where(F.col("class") != F.col("main")) if mine else rows
        return chosen.select("key", block, across, "line", "class", "content", F.lit(mine).alias("mine"))

    def compare(group: Group) -> pd.DataFrame:
        ids, mine = group["line"], group["mine"]
        label = np.unique(group["class"], return_inverse=True)[1]
        hashes, line = _shingles(group["content"].tolist())
        _, element = np.unique(hashes, return_inverse=True)
        line, element = np.divmod(distinct(line * len(hashes) + element), len(hashes))
        sizes = np.bincount(line, minlength=len(ids))
        ends = np.cumsum(sizes)
        held, found = np.zeros(len(hashes), bool), []
        for i in np.flatnonzero(mine):
            own = element[ends[i] - sizes[i] : ends[i]]
            held[own] = True
            both = np.bincount(line[held[element]], minlength=len(ids))
            held[own] = False
            near = np.flatnonzero((both / (sizes[i] + sizes - both) >= least) & (label != label[i]))
            joined, at = np.unique(label[near], return_index=True)
            found += [(ids[i], ids[j]) for j in near[at]]
            label[np.isin(label, joined)] = label[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return map_groups(side(True).unionByName(side(False)), ["key", "rest", "all"], compare, "a long, b long")


def alike_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``line`` and ``group``: hashes of distinct lines that are like others, by group."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, until in slices((batch["one"].str.len() + batch["other"].str.len()).to_numpy(np.int64), HASHED):
                part = batch.iloc[at:until]
                yield part.loc[similarity(part["one"].tolist(), part["other"].tolist()) >= least, ["a", "b"]]

    candidates = stored(_candidates(docs), "line-pairs")
    pairs = candidates.where("not member").select("a", "b")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = stored(_line_texts(docs, wanted), "line-texts")
    both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b").select("a", "b", "one", "other")
    links = stored(both.mapInPandas(verify, "a long, b long"), "line-links")
    classes = linked_classes(links).toDF("line", "group")
    lines = texts.join(classes, "line", "left").select("line", F.coalesce("group", "line").alias("class"), "content")
    members = candidates.where("member").select(F.col("a").alias("key"), F.col("b").alias("line"))
    more = stored(_links_between(members, lines, least), "more-line-links")
    return classes if more.isEmpty() else linked_classes(links.unionByName(more)).toDF("line", "group")


def drop_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with all columns, ``text`` without repeated lines, and ``lines_removed``.

    Of each group of lines alike (a Jaccard similarity of ``least`` or more over runs of seven
    characters, directly or through others) the one with the smallest ``doc_id`` and line
    number stays, in place. Blank lines always stay. Null texts stay null. Rows that share
    an id lose the same line numbers.
    """

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in small_slices(batch.column(1), AT_ONCE):
                split = [split_lines(t) for t in texts.to_pylist()]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                hashes = line_hashes([line for one in split for line in one]).view(np.int64)
                number = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                doc = np.repeat(batch.column(0).slice(first, len(texts)).to_numpy(zero_copy_only=False), sizes)
                kept = hashes != 0
                yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (hashes, doc, number)], ["line", "doc_id", "number"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.mapInArrow(places, "line long, doc_id long, number long")
    lines = found.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    lines = stored(lines.join(alike_lines(texts, least), "line", "left").where("n > 1 or group is not null"), "repeated-lines")
    kept = lines.groupBy(F.coalesce("group", "line").alias("group")).agg(F.min("first").alias("kept"))
    stays = lines.select("line", F.coalesce("group", "line").alias("group")).join(kept, "group").select("line", "kept")
    gone = found.join(stays, "line").where(F.struct("doc_id", "number") != F.col("kept"))
    gone = gone.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("number").alias("_gone"))
    rest = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_gone", i.cast("long"))), "\n")
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)
    return joined.withColumns({"text": text, "lines_removed": F.coalesce(F.size("_gone"), F.lit(0))}).drop("_doc", "_gone")
