"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.llm import quality_rules
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.exact_stream import run_dedup_stream
from faultlake.llm.fuzzy_lines import remove_fuzzy_lines
from faultlake.llm.html_extraction import extract_main_text
from faultlake.llm.licenses import scan_licenses
from faultlake.llm.mixing import MixtureConfig, fit_mixture
from faultlake.llm.near_duplicates import cluster_near_duplicates
from faultlake.llm.sentence_spans import remove_repeated_spans
from faultlake.llm.tokenization import encode
from faultlake.llm.warc import summarize_payloads, read_warc, write_warc
from faultlake.sources.dataset import table_path
from faultlake.storage.scratch import scratch_path

LANGUAGE_MIX = MixtureConfig({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})


def sample_language_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Sample documents labelled high-quality and non-toxic, using their language as ``domain``.

    At most ``max_examples`` labels are sampled by hash, which bounds the size of the id broadcast.
    """
    eligible_ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    sampled_ids = eligible_ids.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return examples.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each page's record."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return summarize_payloads(read_warc(spark, archive_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the wrapper inferred for its host."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE dropout and check that the token ids round-trip."""
    return encode(_read_document_texts(spark, data_dir)).drop("text")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from each document and report the removed ranges."""
    return remove_repeated_spans(_read_document_texts(spark, data_dir))


def fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report the removed lines."""
    return remove_fuzzy_lines(_read_document_texts(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and result under the standard policy."""
    evaluated = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_document_texts(spark, data_dir))
    )
    base_failed = ~quality_rules.BASE_POLICY.accepts(F.col("failure_bits"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, computed by a stateful streaming query."""
    # The braces make the path a glob, the only way a file stream source accepts a single file.
    groups = run_dedup_stream(spark, table_path(data_dir, "{documents}")).groups()
    digest = F.col("digest").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def license_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, score and positions of base phrase matches."""
    base_matches = F.filter("detections", lambda detection: detection["base"])
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["first"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies for the target mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    examples = sample_language_examples(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return fit_mixture(docs, examples, LANGUAGE_MIX).rates()


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
