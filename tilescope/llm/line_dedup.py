"""Removing boilerplate lines that spread across sites.

A line is boilerplate when it occurs on at least ``min_sites`` distinct sites, by
default on ``SITES`` or, in tables with few sites, on half of them.
Its first occurrence (smallest document id, then position) stays, so no text is
lost from the collection; every other occurrence goes.

1. Lines are hashed where they are read and counted per hash. A line that does
   not occur ``min_sites`` times cannot be on that many sites, which leaves a
   small part of all lines.
2. For those, a HyperLogLog sketch of the sites is kept per line hash. Sketches
   merge, so each task sends one per line however common the line is.
3. Lines whose estimate lies near the threshold get exact distinct counts, so
   the sketch's error decides nothing.

Lines are compared without surrounding white space; blank lines are never
boilerplate. A null text has no lines and stays null. A null site counts as one
site of its own. Rows without a document id keep all their lines, as do repeated
rows of the document that holds the first occurrence. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir

#: Estimates within this share of the threshold (and at least two sites) are counted exactly.
NEAR = 0.25
#: Log2 of the sketch's registers: a relative error of about 3 %.
SKETCH_SIZE = 10


#: Distinct sites from which a line counts as boilerplate, and the fewest in tables with few sites.
SITES, LEAST_SITES = 10, 3
BLANKS = " \t\r\v\f"


def _line_key(line: Column) -> Column:
    """A line's hash; null for blank lines."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def site_threshold(docs: DataFrame, site: str = "source") -> int:
    """The number of sites that makes a line boilerplate in this table."""
    sites = docs.select(F.coalesce(F.col(site).cast("string"), F.lit(""))).distinct().count()
    return min(SITES, max(LEAST_SITES, (sites + 1) // 2))


def boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """``occurrences`` (line, site, doc_id, position) to (line, first), the lines
    on at least ``min_sites`` sites with the place of their first occurrence."""
    spread = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE))).alias("sites"),
        F.min(F.struct("doc_id", "position")).alias("first"))
    margin = max(2, round(NEAR * min_sites))
    sure = spread.where(F.col("sites") > min_sites + margin)
    near = spread.where(F.col("sites").between(min_sites - margin, min_sites + margin))
    exact = (occurrences.select("line", "site").join(near.select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sure.select("line", "first").unionByName(near.join(exact, "line").select("line", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int | None = None, site: str = "source",
                       removed: str = "removed_lines") -> DataFrame:
    """``docs`` (doc_id, text, ``site``, ...) with boilerplate lines taken out of
    ``text`` and their number in the column ``removed``; every row stays."""
    ensure_checkpoint_dir(docs.sparkSession)
    min_sites = min_sites or site_threshold(docs, site)
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.transform(F.split("text", "\n"), _line_key)).alias("position", "line")).where("line is not null")
    # Written before they are joined: both sides of a join then come straight from
    # a shuffle, and Spark can split the partition of a very common line.
    common = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line").checkpoint()
    occurrences = lines.join(common, "line").checkpoint()
    found = boilerplate_lines(occurrences, min_sites).checkpoint()
    surplus = (occurrences.join(found, "line")
               .where(F.struct("doc_id", "position") != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set(F.struct("position", "line")).alias("surplus")))

    def kept(lines: Column) -> Column:
        """The lines without the surplus ones. Rows that only share a document's id keep theirs."""
        at_place = F.filter("surplus.surplus", lambda s: _line_key(F.get(lines, s["position"])) == s["line"])
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform(at_place, lambda s: s["position"]))
        return F.transform(rest, lambda i: F.get(lines, i))

    def shortened(lines: Column) -> Column:
        return F.transform(F.array(kept(lines)), lambda k: F.struct(
            F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("removed")))[0]

    # Each text is split once; a one-element array names the result for all that follows.
    result = F.when(F.col("surplus.surplus").isNotNull(), F.transform(F.array(F.split("docs.text", "\n")), shortened)[0])
    docs = docs.drop(removed)
    joined = docs.alias("docs").join(surplus.alias("surplus"), F.col("docs.doc_id") == F.col("surplus.doc_id"), "left")
    cut = joined.select("docs.*", F.struct(result.alias("cut")).alias(removed))
    found = F.col(removed)["cut"]
    return cut.select(*[F.when(found.isNotNull(), found["text"]).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c)
                        for c in docs.columns], F.coalesce(found["removed"], F.lit(0)).alias(removed))
