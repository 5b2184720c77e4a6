"""A naive Bayes domain classifier over hashed word features, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.llm.corpus import DOCUMENT_KEY, document_key, stored, text_or_empty
from faultlake.operators.sizing import repartition_if_small

# Caps the model's row count regardless of corpus size, so it is safe to broadcast.
_NUM_FEATURES = 2**15
_SMOOTHING = 0.5
# Words are not conditionally independent, so cap the effective word count per text. Otherwise a
# text split evenly between two domains would still get an overconfident posterior for one.
_EVIDENCE_WORDS = 4


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model; ``weights`` has one row of per-domain log-likelihoods per feature."""

    domains: list[str]
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, domains: list[str]) -> "DomainClassifier":
        """Train on all ``text`` and ``domain`` rows, dropping domains without examples."""
        examples_df = repartition_if_small(
            train_df.filter(F.col("domain").isin(domains)).select("domain", "text")
        )
        words_df = examples_df.select(
            "domain", F.explode(_split_words()).alias("word")
        ).filter("word != ''")
        counts_df = stored(words_df.groupBy("domain", _hash_word_feature()).count())
        totals = dict(counts_df.groupBy("domain").agg(F.sum("count")).collect())
        observed_domains = [domain for domain in domains if domain in totals]
        likelihoods = [
            (
                F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
                + _SMOOTHING
            )
            / (totals[domain] + _SMOOTHING * F.count("*").over(Window.partitionBy()))
            for domain in observed_domains
        ]
        log_likelihoods = F.array(*map(F.log, likelihoods)).cast("array<double>")
        return cls(
            observed_domains,
            stored(counts_df.groupBy("feature").agg(log_likelihoods.alias("weights"))),
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return each document's key, ``doc_id``, ``n_rows``, ``n_tokens`` and ``posteriors``.

        Text is tokenized on ASCII whitespace and punctuation. The prior is uniform, so a text
        with no known words gets a uniform posterior. Word weights are aggregated map-side, so
        only one row per document is shuffled.
        """
        keyed_df = repartition_if_small(docs.select("doc_id", "text")).select(
            "*", *document_key()
        )
        words_df = keyed_df.select(
            "doc_id", *DOCUMENT_KEY, F.posexplode(_split_words()).alias("place", "word")
        )
        is_word = F.col("word") != ""
        weighted_df = words_df.withColumn(
            "feature", F.when(is_word, _hash_word_feature())
        ).join(F.broadcast(self.weights), "feature", "left")
        weight_sums = [F.sum(F.col("weights")[i]) for i in range(len(self.domains))]
        scores_df = weighted_df.groupBy("doc_id", *DOCUMENT_KEY).agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count_if(is_word).alias("words"),
            F.count("weights").alias("known"),
            F.array(*weight_sums).cast("array<double>").alias("sums"),
        )
        temperature = F.greatest("n_rows", F.col("known") / _EVIDENCE_WORDS)
        odds = F.transform(
            "sums",
            lambda x: F.coalesce(
                F.exp((x - F.array_max("sums")) / temperature), F.lit(1.0)
            ),
        )
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return scores_df.withColumn("odds", odds).select(
            *DOCUMENT_KEY,
            "doc_id",
            "n_rows",
            F.expr("words DIV n_rows").alias("n_tokens"),
            F.transform("odds", lambda x: x / total_odds).alias("posteriors"),
        )


def _split_words() -> Column:
    return F.split(F.lower(text_or_empty()), r"[\s\p{Punct}]+")


def _hash_word_feature() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(_NUM_FEATURES)).alias("feature")
