"""The training-data operators applied to whole tables.

Each query takes the session and the folder that holds the tables as Parquet
(``documents.parquet``, ``pages.parquet``, ...), and returns one row per document,
page, conversation, or finding, with the columns named in its docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.llm import (byte_bpe, class_lm, conversations, decontaminate, divergence, line_dedup, main_text, neighbours,
                           quality, simhash, url_filter, web_archive, whitening)
from tilescope.session import work_dir

#: Words in a SimHash shingle.
SHINGLE_WORDS = 3
#: Score from which a text counts as good. Low, so that doubtful texts stay.
QUALITY_THRESHOLD = 0.3
NEIGHBOURS = 5
#: Hosts and paths whose pages are wanted or not; the longest rule that fits decides.
URL_RULES = [
    url_filter.Rule("com", "/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.Rule("net", "/es/", url_filter.BLOCK),
    url_filter.Rule("net", "/fr/", url_filter.BLOCK),
]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold() -> Column:
    """A fifth from 0 to 4 for each document, the same wherever it is computed."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def byte_bpe_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_texts(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document with digests of the ids and of the decoded
    text: doc_id, n_tokens, ids_sha256, decoded_sha256, ids."""
    return byte_bpe.encode_documents(table(spark, base, "documents"), byte_bpe_ranks())


def remove_boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that recur across sites: doc_id, source,
    text, removed_lines."""
    return line_dedup.remove_boilerplate(table(spark, base, "documents").select("doc_id", "source", "text"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """Fitted without the documents whose fold is held out."""
    return quality.fit_quality(docs, labels.where(_fold() != 0))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, quality_model(docs, table(spark, base, "labels")))
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def render_chats(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation that no longer one repeats, in chat format: conv_id,
    part, n_turns, copies, rendered."""
    return conversations.render_conversations(table(spark, base, "conversations"))


def score_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity."""
    scored = class_lm.score_documents(table(spark, base, "documents").select("doc_id", "text"), _fold() != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")


def index_captures(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC files and read back, in the order of the merged
    index: page_id, payload_bytes, payload_digest, record_type, refers_to, url_key,
    captured_at, archive, offset."""
    merged = web_archive.capture_histories(table(spark, base, "pages"), work_dir(spark, "web_archive"))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                         "captured_at", "archive", "offset")


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return main_text.extract_main_text(table(spark, base, "pages"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group: doc_id, fingerprint,
    component_id."""
    groups = simhash.near_duplicate_groups(table(spark, base, "documents"), SHINGLE_WORDS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, edits."""
    return decontaminate.find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def search_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The nearest others of every fiftieth vector: query_id, rank, vec_id, score."""
    return neighbours.nearest_vectors(table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def whiten_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector along the leading directions of the table: vec_id, component, n,
    deviation, whitened, explained, identity_error. Whole steps are compared, so a
    constant added to all entries would change nothing."""
    return whitening.whiten(table(spark, base, "embeddings"))


def audit_source_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language, and the
    terms that set it apart: lang, source, part, item, value, rank."""
    return divergence.audit_sources(table(spark, base, "documents"))


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every page allowed or blocked by its URL: page_id, host, path, rule, verdict, score."""
    return url_filter.judge_urls(table(spark, base, "pages"), URL_RULES)
