"""From raw documents to token ids: filter, deduplicate twice, mix by language and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Empty input produces empty output, texts
are never truncated, null ids sort last, and deduplication keeps one copy of identical rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.exact_stream import drop_exact_duplicates
from faultlake.llm.mixing import fit_mixture
from faultlake.llm.near_duplicates import drop_near_duplicates
from faultlake.llm.quality_rules import filter_by_policy
from faultlake.llm.queries import LANGUAGE_MIX, sample_language_examples
from faultlake.llm.tokenization import encode
from faultlake.session import build_session
from faultlake.storage.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy, dropping null and empty texts."""
    return filter_by_policy(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each language's target share.

    Language identification is trained on the documents marked as good in the ``labels`` table. If
    there are none, every document with at least one word is kept once.
    """
    examples = sample_language_examples(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return fit_mixture(docs, examples, LANGUAGE_MIX).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with a different segmentation seed per document ``copy``."""
    doc_counts = docs.groupBy("doc_id", "text").count()
    copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
    return encode(
        doc_counts.select("doc_id", copy_index, "text"), seed=F.col("copy")
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_languages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
