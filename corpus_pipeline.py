"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, base), ``docs`` being what the stage before kept
and ``base`` the folder of the other tables. All but the last return the columns
of ``documents``. ``run`` writes every stage's result as Parquet in the shared work
folder and reads it back, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.llm import byte_bpe, decontaminate, line_dedup, quality, queries, simhash
from tilescope.session import work_dir


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that the quality model rejects."""
    model = queries.quality_model(docs, queries.table(spark, base, "labels"))
    score = unused(docs, "quality")
    scored = quality.score_documents(docs, model, score)
    return scored.where(F.col(score) >= queries.QUALITY_THRESHOLD).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Takes boilerplate lines out of the texts; ``n_chars`` follows the text."""
    removed = unused(docs, "removed")
    cleaned = line_dedup.remove_boilerplate(docs, removed=removed)
    length = F.when(F.col(removed) > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turns the remaining texts into token ids."""
    return byte_bpe.encode_documents(docs, queries.byte_bpe_ranks())


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies the stages to ``documents`` and returns the last one's result."""
    docs, folder = queries.table(spark, base, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
