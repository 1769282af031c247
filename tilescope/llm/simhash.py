"""Near-duplicate documents by 64-bit SimHash fingerprints.

Texts whose fingerprints differ in at most two bits are linked, and the
connected components of those links are the groups of near-duplicates.

1. ``fingerprint_documents``: one pass over the texts. Every run of
   ``shingle`` words votes on the 64 bits with its hash.
2. ``link_fingerprints``: works on *distinct* fingerprints, so a group of exact
   copies costs one row. Two fingerprints at most two bits apart agree on at
   least two of four 16-bit blocks, so they share one of six 32-bit keys. Each
   fingerprint carries a pivot table: its Hamming distances to a set of
   reference fingerprints. Distances obey the triangle inequality, so a pair
   whose distances to any pivot differ by more than two cannot be within two
   bits and is discarded; the survivors are verified by an exact comparison.
3. Keys held by very many distinct fingerprints (near-copies of one text that
   differ in a few bits) would give a quadratic number of pairs. Their members
   instead meet at *midpoints*: two values within two bits of each other have a
   common value within one bit of both, and values that meet at one are within
   two bits of each other. Each member emits itself and its one-bit
   neighbours, and everything that meets links to the smallest member: the
   same components from a number of rows linear in the members.
4. ``near_duplicate_groups``: labels every document with the smallest
   ``doc_id`` it can reach.

Null texts and texts without words have the fingerprint zero and are linked
like any other. Repeated rows get the same answer once per row. Rows with a
null id keep their fingerprint and take their group's smallest non-null id.
An empty table gives an empty result.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.operators.components import component_labels
from tilescope.operators.sizes import measured
from tilescope.session import ensure_checkpoint_dir

HASH_SEED = 42
MAX_BITS = 2
#: Distinct fingerprints under one key up to which pairs are compared directly.
PAIR_LIMIT = 64
#: Reference fingerprints of the pivot table, drawn once from a fixed seed.
PIVOTS = [random.Random(8).getrandbits(64) for _ in range(12)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white
    space, and a text shorter than a shingle votes once with its whole word
    sequence. A bit is set if more than half of the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    votes = np.zeros(64, dtype=np.int64)
    total = len(words) - shingle + 1
    step = 1 << 16
    for start in range(0, total, step):
        size = min(step, total - start)
        runs = zip(*(words[start + i:start + i + size] for i in range(shingle)), strict=True)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)),
                             dtype=">u8", count=size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprint_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, fp), the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _pivot_table(fp: Column) -> Column:
    return F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)))) for p in PIVOTS])


def _block_keys(fp: Column) -> Column:
    """The six pairs of 16-bit blocks, each as one long with the pair's number above it."""
    block = [F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    pairs = [(i, j) for i in range(4) for j in range(i + 1, 4)]
    return F.array(*[F.lit(n << 32).bitwiseOR(F.shiftleft(block[i], 16)).bitwiseOR(block[j])
                     for n, (i, j) in enumerate(pairs)])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Distinct ``prints`` (fp) to links (a, b) whose connected components are
    those of all pairs at most ``MAX_BITS`` apart."""
    keyed = prints.select("fp", F.explode(_block_keys(F.col("fp"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(sizes, "key")

    few = shared.where(F.col("members") <= PAIR_LIMIT).select("key", "fp", _pivot_table(F.col("fp")).alias("pivots"))
    left, right = few.alias("l"), few.alias("r")
    coordinates_near = F.lit(True)
    for i in range(len(PIVOTS)):
        coordinates_near &= F.abs(F.col("l.pivots")[i] - F.col("r.pivots")[i]) <= MAX_BITS
    pairs = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp")) & coordinates_near)
             .where(F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= MAX_BITS)
             .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))

    many = shared.where(F.col("members") > PAIR_LIMIT).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    meeting = many.select("fp", F.explode(F.transform(flips, lambda m: F.col("fp").bitwiseXOR(m))).alias("midpoint"))
    lowest = meeting.groupBy("midpoint").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).where("a < top")
    stars = meeting.join(lowest, "midpoint").where("fp > a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, fp, component_id), one row per input row."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint_documents(docs, shingle).checkpoint()
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    labels = component_labels(smallest.select(F.col("fp").alias("node")), link_fingerprints(smallest.select("fp")), [])
    named = smallest.join(labels, smallest.fp == labels.node).select("fp", "low", "label")
    groups = named.groupBy("label").agg(F.min("low").alias("component_id"))
    return prints.join(named.join(groups, "label").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` without the documents that a smaller ``doc_id`` of their group
    stands for. Columns are unchanged. Rows without an id stay, since no group
    can name them, and rows that repeat a kept id are that same document and stay."""
    dropped = near_duplicate_groups(docs, shingle).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(measured(dropped), "doc_id", "left_anti").select(docs.columns)
