"""Toxicity scores from the nearest labelled documents.

Labelled examples become TF-IDF vectors over the terms that tell the classes apart: words
and word beginnings. They lie in an inverted index whose lists are cut into blocks of
examples, each with its largest weight (Ding and Suel, "Faster top-k document retrieval
using block-max indexes", 2011). The block maxima bound every cosine from above, so a
search reads only blocks that can still hold one of the nearest examples and is exact.
The index holds a bounded number of examples and goes to every task; texts stay in place.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeweave.llm.tokens import gather, small_slices

BLOCK = 32
_FOUND = "score double, evidence array<struct<doc_id: long, likeness: double, toxic: int>>"
_EDGES = ".,;:!?\"'()[]{}|<>*-_"


def terms_of(word: str, stem: int = 5) -> tuple[str, ...]:
    """The terms of a word: itself in lower case without outer punctuation, and its beginning."""
    word = word.strip(_EDGES).lower()
    if not word:
        return ()
    return (word, word[:stem] + "*") if len(word) > stem else (word,)


@dataclass
class NeighbourIndex:
    """Block-max inverted index of labelled examples.

    ``term_at`` gives the entries of a term: one per block that holds it, with the block,
    its largest weight there and where its postings (example, weight) start and end.
    """

    terms: dict[str, int]
    idf: np.ndarray
    term_at: np.ndarray
    entry_block: np.ndarray
    entry_max: np.ndarray
    posting_at: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    base_rate: float
    k: int = 10

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive cosine, nearest first; ties by position."""
        sizes = self.term_at[terms + 1] - self.term_at[terms]
        entries = gather(np.arange(len(self.entry_block)), self.term_at[terms], sizes)
        factors = np.repeat(weights, sizes)
        blocks = self.entry_block[entries]
        bounds = np.bincount(blocks, factors * self.entry_max[entries], -(-len(self.labels) // BLOCK))
        cosines = np.zeros(len(self.labels))
        order = np.argsort(-bounds, kind="stable")
        done, step, least = 0, 2, 0.0
        while done < len(order) and bounds[order[done]] > 0 and bounds[order[done]] >= least - 1e-12:
            now = np.zeros(len(order), bool)
            now[order[done : done + step]] = True
            read = now[blocks]
            lengths = self.posting_at[entries[read] + 1] - self.posting_at[entries[read]]
            at = gather(np.arange(len(self.example)), self.posting_at[entries[read]], lengths)
            cosines += np.bincount(self.example[at], np.repeat(factors[read], lengths) * self.weight[at], len(cosines))
            done, step = done + step, step * 4
            if len(cosines) > self.k:
                least = -np.partition(-cosines, self.k - 1)[self.k - 1]
        best = np.argsort(-cosines, kind="stable")[: self.k]
        best = best[cosines[best] > 0]
        return best, np.minimum(cosines[best], 1.0)

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Likelihood of label 1, and the examples it rests on.

        Votes weigh by cosine, and the base rate of texts without any known term counts as
        a weak vote, so few distant neighbours move the score little.
        """
        if not len(terms):
            return self.base_rate, []
        weights = (1 + np.log(counts)) * self.idf[terms]
        near, cosines = self.nearest(terms, weights / np.sqrt((weights**2).sum()))
        votes = float((cosines * self.labels[near]).sum()) + 0.1 * self.base_rate
        evidence = [
            {"doc_id": int(d), "likeness": float(c), "toxic": int(y)}
            for d, c, y in zip(self.doc_ids[near], cosines, self.labels[near], strict=True)
        ]
        return votes / (float(cosines.sum()) + 0.1), evidence


def build_index(examples: list[tuple[int, str, int]], max_terms: int = 8192, least_evidence: float = 10.8) -> NeighbourIndex:
    """An index of ``(doc_id, text, label)`` rows.

    A term counts if its presence and the label depend on each other: a likelihood-ratio
    statistic of at least ``least_evidence`` (0.1 % by chance). The ``max_terms`` with the
    most evidence are kept.
    """
    # Terms are numbered and counted in arrays: a dictionary for each text would need many times the texts' size.
    numbers: dict[str, int] = {}
    bags = []
    for _, text, _ in examples:
        found = [numbers.setdefault(t, len(numbers)) for w in text.split() for t in terms_of(w)]
        bags.append(np.unique(np.array(found, np.int32), return_counts=True))
    labels = np.array([y for *_, y in examples], np.int64)
    n, positives = len(labels), int(labels.sum())

    def texts_with_term(chosen: Iterable[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([np.zeros(0, np.int32), *chosen]), minlength=len(numbers))

    seen = texts_with_term(term for term, _ in bags)
    toxic = texts_with_term(term for (term, _), label in zip(bags, labels, strict=True) if label)

    def evidence(total: int, hit: int) -> float:
        cells = ((hit, total, positives), (total - hit, total, n - positives), (positives - hit, n - total, positives))
        cells += ((n - total - positives + hit, n - total, n - positives),)
        return 2 * sum(o * math.log(o * n / (row * column)) for o, row, column in cells if o)

    scored = sorted((-evidence(int(seen[i]), int(toxic[i])), t) for t, i in numbers.items() if seen[i] > 2)
    terms = {t: i for i, t in enumerate(t for e, t in scored[:max_terms] if -e >= least_evidence)}
    chosen = np.array([numbers[t] for t in terms], np.int64)
    idf = np.log((1 + n) / (1 + seen[chosen].astype(float))) + 1
    place_of = np.full(len(numbers), -1)
    place_of[chosen] = np.arange(len(chosen))
    bags = [(place_of[term][place_of[term] >= 0], count[place_of[term] >= 0]) for term, count in bags]
    bare = [y for (term, _), y in zip(bags, labels, strict=True) if not len(term)]
    # Examples that share their strongest term lie together, which makes block maxima tight.
    order = sorted((i for i in range(n) if len(bags[i][0])), key=lambda i: (bags[i][0].min(), labels[i], examples[i][0]))
    weights = [np.zeros(0)]
    for i in order:
        own = np.array([1 + math.log(c) for c in bags[i][1].tolist()]) * idf[bags[i][0]]
        weights.append(own / math.sqrt(math.fsum(own * own)))
    term = np.concatenate([np.zeros(0, np.int64), *(bags[i][0] for i in order)])
    place = np.repeat(np.arange(len(order)), [len(bags[i][0]) for i in order])
    by_term = np.lexsort((place, term))
    term, place, weight = term[by_term], place[by_term], np.concatenate(weights)[by_term]
    block = place // BLOCK
    first = np.flatnonzero(np.diff(term * (n + 1) + block, prepend=-1))
    return NeighbourIndex(
        terms=terms,
        idf=idf,
        term_at=np.searchsorted(term[first], np.arange(len(terms) + 1)),
        entry_block=block[first].astype(np.int64),
        entry_max=np.maximum.reduceat(weight, first) if len(first) else np.zeros(0),
        posting_at=np.append(first, len(term)),
        example=place.astype(np.int64),
        weight=weight.astype(float),
        doc_ids=np.array([examples[i][0] for i in order], np.int64),
        labels=labels[order].astype(np.int64),
        base_rate=(sum(bare) + 1) / (len(bare) + 20),
    )


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 8000, max_chars: int = 20_000) -> NeighbourIndex:
    """An index of labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    Learns from at most ``max_examples`` documents, chosen by a hash of their id, so the
    index stays small whatever the corpus. Those without text or with more than ``max_chars``
    characters are left out, and rows without a label are no examples. The ids are chosen
    among the labels alone; only the texts of that short list are then looked up.
    """
    place = F.xxhash64("doc_id")
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # About twice as many ids as needed pass the threshold, so few rows have to be sorted.
    share = min(1.0, 2 * max_examples / max(labels.count(), 1))
    chosen = marked.where(F.pmod(place, F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy(place, "doc_id").limit(max_examples)
    rows = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(place, "doc_id", "text").limit(max_examples).select(F.col("doc_id").cast("long"), "text", "toxic")
    return build_index([tuple(r) for r in rows.collect()])


def score_texts(docs: DataFrame, index: NeighbourIndex) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 and the labelled examples it rests on (``evidence``).

    Only ``text`` counts. Null, empty and term-free texts get the base rate and no evidence.
    Equal texts get equal scores. Columns of these names are replaced, all others kept.
    """
    docs = docs.drop("score", "evidence")
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("likeness", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            for first, texts in small_slices(batch.column(at).fill_null("")):
                scores, evidence = zip(*(index.score(*bag) for bag in _bags(texts, index.terms)), strict=True)
                part = batch.slice(first, len(texts))
                new = [pa.array(scores, pa.float64()), pa.array(evidence, kind)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "score", "evidence"])

    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(_FOUND).fields)
    return docs.mapInArrow(run, schema)


def _bags(texts: pa.Array, terms: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's known terms and how often they occur, from one look at distinct words."""
    split = pc.utf8_split_whitespace(texts)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    words = split.flatten().dictionary_encode()
    known = [[terms[t] for t in terms_of(w) if t in terms] for w in words.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter((t for one in known for t in one), np.int64, int(sizes.sum()))
    codes = words.indices.to_numpy(zero_copy_only=False)
    lengths = sizes[codes]
    found = gather(flat, (np.cumsum(sizes) - sizes)[codes], lengths)
    until = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
    for start, end in zip(until[:-1], until[1:], strict=True):
        yield np.unique(found[start:end], return_counts=True)
