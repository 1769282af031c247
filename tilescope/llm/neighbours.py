"""Nearest vectors by cosine, with an inverted-file index and adaptive scans.

1. ``fit_index`` places list centres with k-means on a bounded sample, and finds
   how many lists a query must probe for the sample's true neighbours to lie in
   them. Every vector is then indexed under its nearest centre.
2. Queries meet the vectors of their probed lists list by list. Long lists are cut
   into pieces, so a list that holds a third of all vectors is many groups.
3. Within a piece, unit vectors are compared after a random rotation, one block of
   columns at a time. After a rotation the distance over the first columns
   estimates the whole distance, so a test on the partial distance abandons most
   candidates early. The ones most promising after the first block set the bar.
4. Survivors get their exact cosine on the original vectors in double precision.

Vectors that are null, zero, or hold null or non-finite numbers take no part. Vectors
of different length are searched separately. A query whose nearest lists hold too few
vectors probes as many more as it takes. Equal scores go to the smaller id. Rows
that repeat an id are one vector's copies: none is a neighbour of its own id. With
fewer candidates than asked for, all are returned. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centres are fitted on.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
LIST_ROWS = 1_000
MAX_LISTS = 2048
#: Share of the sample's true neighbours that must lie in the probed lists.
REACH = 0.96
#: Vectors, and queries, of one group.
PIECE_ROWS = 10_000
QUERY_ROWS = 20_000
COLUMNS = 16
#: Strength of the test on partial distances: larger abandons fewer candidates.
CONFIDENCE = 2.1


@dataclass
class ListIndex:
    centres: np.ndarray
    probes: int


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the vectors that can be compared."""
    numbers = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return numbers.where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def fit_index(vectors: DataFrame, rows: int, k: int) -> ListIndex:
    """Centres and probes from at most ``SAMPLE_ROWS`` of the ``rows`` usable vectors."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = chosen.limit(SAMPLE_ROWS + SAMPLE_ROWS // 4).toPandas().sort_values("vec_id")["embedding"]
    unit = _unit(np.array(sample.tolist()))
    lists = int(np.clip(rows // LIST_ROWS, 1, min(MAX_LISTS, len(unit))))
    centres = unit[np.random.default_rng(10).permutation(len(unit))[:lists]]
    for _ in range(12):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        filled = np.linalg.norm(sums, axis=1) > 1e-12
        centres[filled] = _unit(sums[filled])
    nearest = (unit @ centres.T).argmax(axis=1)
    queries = np.arange(0, len(unit), max(1, len(unit) // SAMPLE_QUERIES))
    scores = unit[queries] @ unit.T
    scores[np.arange(len(queries)), queries] = -np.inf
    found = np.argsort(-scores, axis=1)[:, :min(k, len(unit) - 1)]
    ranks = np.argsort(np.argsort(-(unit[queries] @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(ranks, nearest[found], axis=1).ravel() if found.size else np.zeros(1)
    return ListIndex(centres, 1 + int(np.quantile(needed, REACH, method="higher")))


def _with_lists(vectors: DataFrame, index: ListIndex, probes: int, held: np.ndarray | None = None, k: int = 0) -> DataFrame:
    """``vectors`` with their ``probes`` nearest lists, or as many more as it takes to hold
    ``k`` others, given how many vectors each list has."""
    shared = vectors.sparkSession.sparkContext.broadcast(index.centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            near = np.argsort(-(_matrix(batch.column(1), centres.shape[1]) @ centres.T), axis=1, kind="stable")
            enough = np.full(len(near), probes)
            if held is not None:
                enough = np.maximum(enough, 1 + (np.cumsum(held[near], axis=1) <= k).sum(axis=1))
            lists = pa.array([row[:n] for row, n in zip(near, enough, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "lists"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, lists array<long>")


def scan_piece(query: np.ndarray, rotated: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows of ``rotated`` that may be among the ``k`` nearest to
    ``query``, abandoning the others from partial distances."""
    size = rotated.shape[1]
    alive = np.arange(len(rotated))
    partial = ((rotated[:, :COLUMNS] - query[:COLUMNS]) ** 2).sum(axis=1)
    if len(alive) <= k:
        return alive
    promising = np.argpartition(partial, k - 1)[:k]
    bar = ((rotated[promising] - query) ** 2).sum(axis=1).max() + 1e-9
    for done in range(COLUMNS, size, COLUMNS):
        keep = partial <= bar * done / size * (1 + CONFIDENCE / np.sqrt(done)) ** 2
        alive, partial = alive[keep], partial[keep]
        partial = partial + ((rotated[alive, done:done + COLUMNS] - query[done:done + COLUMNS]) ** 2).sum(axis=1)
    return np.union1d(alive[partial <= bar], promising)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each vector of ``vectors`` (vec_id, embedding) where ``is_query`` holds,
    its ``k`` nearest others: (query_id, rank, vec_id, score)."""
    usable = usable_vectors(vectors)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    found = [_nearest(usable.where(F.size("embedding") == size), rows, is_query, k) for size, rows in sizes]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")


def _nearest(vectors: DataFrame, rows: int, is_query: Column, k: int) -> DataFrame:
    """``nearest_vectors`` for ``rows`` usable vectors of one length."""
    schema = "query_id long, vec_id long, score double"
    index = fit_index(vectors, rows, k)
    size = index.centres.shape[1]
    queries = vectors.where(is_query).dropDuplicates(["vec_id"])

    indexed = _with_lists(vectors, index, 1).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    lists = indexed.groupBy("list").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()
    held = np.zeros(len(index.centres), np.int64)
    pieces, blocks = held.copy(), held.copy()
    for row in lists:
        held[row["list"]], pieces[row["list"]] = row["ids"], 1 + row["rows"] // PIECE_ROWS
    asking = _with_lists(queries, index, index.probes, held, k).select("vec_id", "embedding", F.explode("lists").alias("list"))
    for row in asking.groupBy("list").count().collect():
        blocks[row["list"]] = 1 + row["count"] // QUERY_ROWS
    # Both are cut by list: its vectors into pieces, and the queries that probe it into blocks.
    n_pieces, n_blocks = [F.get(F.lit(n.tolist()), F.col("list").cast("int")).cast("long") for n in (pieces, blocks)]
    candidates = indexed.select(
        "*", F.pmod(F.xxhash64("vec_id"), n_pieces).alias("piece"), n_blocks.alias("blocks")).where("blocks > 0").select(
        "vec_id", "embedding", "list", "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    probing = (asking.withColumn("pieces", n_pieces).where("pieces > 0").select(
        "vec_id", "embedding", "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"),
        F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block")))
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and there.num_rows:
            ids, wanted = there["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            original, sought = _matrix(there["embedding"], size), _matrix(asked["embedding"], size)
            lengths = np.sqrt((original ** 2).sum(axis=1))
            rotated, turned = _unit(original) @ rotation, _unit(sought) @ rotation
            for i, query_id in enumerate(wanted):
                others = ids != query_id
                own = not others.all()
                near = scan_piece(turned[i], rotated[others] if own else rotated, k)
                near = np.flatnonzero(others)[near] if own else near
                norm = np.sqrt((sought[i] ** 2).sum())
                scores = (original[near] * sought[i]).sum(axis=1) / (lengths[near] * norm)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 3
        return pa.table([pa.array(columns[0], pa.int64()) if out else pa.array([], pa.int64()),
                         pa.array(columns[1], pa.int64()) if out else pa.array([], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    key = ["list", "piece", "block"]
    found = probing.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
