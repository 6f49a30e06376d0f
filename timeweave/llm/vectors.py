"""Near-duplicate embeddings by spherical k-means cells, exact at a cosine threshold.

Vectors are dealt to the cells of a spherical k-means fit on a bounded sample. A vector
also visits other cells in which a partner could live: partners are at most
``sqrt(2 - 2 t)`` apart, so only cells whose border is nearer than that count, and no pair
is lost. Of two cells only one receives visitors from the other, and visitors meet the
cell's own vectors but not each other, so every pair is compared once. Large cells are cut
into blocks, each pair of blocks is compared in a task of its own by matrix products, and
counts are added up.

Vectors within half the threshold angle of their centre all link with one another. They
are that cell's core: it is counted, not compared, so a mass of near copies costs no more
than as many different vectors. Tasks return link counts and a few connecting edges, never
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.llm.classes import linked_classes
from timeweave.llm.storage import stored

_FOUND = "vec_id long, n_links long, near long"


def unit_rows(values: pd.Series) -> np.ndarray:
    """The vectors as unit rows in double precision."""
    rows = np.stack(values.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, cells: int, sample: int, rounds: int = 10) -> np.ndarray:
    """Centres of a spherical k-means over at most ``sample`` vectors, chosen by a hash."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()
    if rows.empty:
        return np.zeros((0, 0))
    points = unit_rows(rows["embedding"])
    centres = points[: min(cells, len(points))].copy()
    for _ in range(rounds):
        home = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can link: not null, of positive length, all components finite."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(good & F.exists("embedding", lambda x: x != 0))


def block_pairs(dealt: DataFrame, limit: float, most: int) -> DataFrame:
    """The rows of each cell in pairs of blocks (``one``, ``other``) of about ``most`` rows or fewer.

    A cell's own vectors outside the core meet one another and the visitors. The core only
    meets vectors at its rim, those with a cosine of ``limit`` or more to the centre
    (``with_core``). ``first`` marks the rows of block ``one``. Blocks of visitors have
    negative numbers.
    """
    rim = ~F.col("core") & (F.col("to_centre") >= limit)
    outer = F.col("home") & ~F.col("core")
    sizes = dealt.groupBy("cell").agg(
        F.count_if(outer).alias("_outer"), F.count_if("core").alias("_inner"), F.count_if(rim).alias("_rim"), F.count_if(~F.col("home")).alias("_visitors")
    )
    rows = dealt.join(sizes, "cell")

    def block(size: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.floor(F.col(size) / most) + 1)

    def every(size: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.floor(F.col(size) / most))

    def pairs(chosen: Column, with_core: bool, first: bool, one: Column, other: Column) -> DataFrame:
        marks = {"with_core": F.lit(with_core), "first": F.lit(first)}
        return rows.where(chosen).withColumns(marks).withColumn("one", one).withColumn("other", other).select(columns)

    columns = ["cell", "with_core", "one", "other", "first", "vec_id", "embedding"]
    own = rows.where(outer).withColumn("_own", block("_outer")).withColumn("_met", F.explode(every("_outer")))
    own = own.withColumns({"one": F.least("_own", "_met"), "other": F.greatest("_own", "_met"), "first": F.col("_own") <= F.col("_met")})
    own = own.withColumn("with_core", F.lit(False)).select(columns)
    hosts = pairs(outer & (F.col("_visitors") > 0), False, True, block("_outer"), F.explode(F.transform(every("_visitors"), lambda i: -1 - i)))
    visitors = pairs(~F.col("home") & (F.col("_outer") > 0), False, False, F.explode(every("_outer")), -1 - block("_visitors"))
    inner = pairs(F.col("core") & (F.col("_rim") > 0), True, True, block("_inner"), F.explode(every("_rim")))
    rims = pairs(rim & (F.col("_inner") > 0), True, False, F.explode(every("_inner")), block("_rim"))
    return own.unionByName(hosts).unionByName(visitors).unionByName(inner).unionByName(rims)


def visits(
    batch: pd.DataFrame, centres: np.ndarray, between: np.ndarray, half: float, reach: float, most: int = 50_000
) -> Iterator[pd.DataFrame]:
    """The vectors of ``batch``, each once for its own cell and once for every other that it
    visits to find partners, in frames of at most ``most`` rows (or one vector's).

    Partners in the remaining cells visit this vector's cell instead. Which of two cells
    receives visitors alternates, so that all cells get about as many.

    The number of cells grows with the table and vectors without structure visit most of
    them, so a whole batch of copies would not fit a worker's memory.
    """
    step = max(1, most // len(centres))
    for start in range(0, len(batch), step):
        part = batch.iloc[start : start + step]
        points = unit_rows(part["embedding"])
        near = points @ centres.T
        home = near.argmax(axis=1)
        best = near[np.arange(len(near)), home]
        cells = np.arange(len(centres))
        receives = (cells < home[:, None]) == ((cells + home[:, None]) % 2 == 0)
        at, cell = np.nonzero((near >= best[:, None] - reach * between[home]) & receives | (cells == home[:, None]))
        yield pd.DataFrame(
            {
                "cell": cell,
                "vec_id": part["vec_id"].to_numpy()[at],
                "home": home[at] == cell,
                "core": (best >= half)[at] & (home[at] == cell),
                "to_centre": near[at, cell],
                "embedding": [points[i].tobytes() for i in at],
            }
        )


def near_pairs(one: np.ndarray, other: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``one`` and ``other`` (unit rows) with a cosine of ``threshold`` or more.

    Single precision decides all pairs but those too near the threshold for it. Rows with
    such a pair are multiplied again in double precision.
    """
    slack = 1e-7 * (one.shape[1] + 10)
    rough = one.astype(np.float32) @ other.astype(np.float32).T
    near = rough >= threshold - slack
    row, column = np.divmod(np.flatnonzero(near), max(1, len(other)))
    again = np.unique(row[rough[row, column] < threshold + slack])
    if not len(again):
        return row, column
    near[again] = one[again] @ other.T >= threshold
    return np.divmod(np.flatnonzero(near), len(other))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, cell_rows: int = 4000, sample: int = 20_000, block: int = 1024) -> DataFrame:
    """Links between ``vectors`` (``vec_id``, ``embedding``) with a cosine of ``threshold`` or more.

    One row per input row: ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is the row itself). Rows that
    share a vector link like any others. Null, zero and non-finite vectors link with nothing.
    All vectors must have one length; ids must be unique. ``sample`` bounds what the centres
    learn from, every vector is compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    good = usable(rows)
    centres = fit_centres(good, max(1, good.count() // cell_rows), sample)
    if not len(centres):
        return alone
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    # A core vector can only link with others that are near enough to the centre.
    limit = math.cos(min(math.pi, 1.5 * math.acos(threshold))) - 1e-9
    between = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from visits(batch, centres, between, half, reach)

    schema = "cell int, vec_id long, home boolean, core boolean, to_centre double, embedding binary"
    dealt = stored(good.mapInPandas(deal, schema), "vector-cells")
    cores = dealt.where("core").groupBy("cell").agg(F.count("*").alias("size"), F.min("vec_id").alias("first"))
    in_core = dealt.where("core").join(cores, "cell").select("vec_id", (F.col("size") - 1).alias("n_links"), F.col("first").alias("near"))

    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks, or within one, counted for both ends."""
        _, with_core, first_block, second_block = key
        ids, first = pair["vec_id"].to_numpy(), pair["first"].to_numpy()
        points = np.frombuffer(b"".join(pair["embedding"]), np.float64).reshape(len(ids), -1)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        within = not with_core and first_block == second_block
        one, other = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
        for start in range(0, len(one), block):
            mine = one[start : start + block]
            row, column = near_pairs(points[mine], points[other], threshold)
            row, column = mine[row], other[column]
            row, column = row[row != column], column[row != column]
            links += np.bincount(row, minlength=len(ids))
            if not within:
                links += np.bincount(column, minlength=len(ids))
            while len(row) and (label[row] != label[column]).any():
                low = np.minimum(label[row], label[column])
                np.minimum.at(label, row, low)
                np.minimum.at(label, column, low)
                label = label[label]
        found = (links > 0) | (label != np.arange(len(ids)))
        return pd.DataFrame({"vec_id": ids[found], "n_links": links[found], "near": ids[label[found]]})

    pairs = block_pairs(dealt, limit, 2 * cell_rows)
    compared = pairs.groupBy("cell", "with_core", "one", "other").applyInPandas(compare, _FOUND)
    found = stored(in_core.unionByName(compared), "vector-links")
    components = linked_classes(found.select("vec_id", "near"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = rows.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
