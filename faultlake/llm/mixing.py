"""Resample a corpus to target domain weights when documents have soft domain assignments.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the expected token
counts of the domains. Projected gradient descent finds bounded rates that minimise the squared
error between those counts and the targets. Every rate's gradient follows from one residual per
domain, so each step is one aggregation over a narrow table, and rates are recomputed from the
residual history instead of being stored after each step. Rows are processed only with DataFrame
operations.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.llm.corpus import DOCUMENT_KEY, document_key, disable_broadcast, stored
from faultlake.llm.domains import DomainClassifier


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain weights and limits on document upsampling.

    ``budget`` is the mixture size as a multiple of the corpus size. Fitting stops when no domain's
    token count changes by more than ``tolerance`` times the mixture size in one step, or after
    ``most_steps`` steps.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    highest_rate: float = 4.0
    seed: int = 0
    tolerance: float = 1e-5
    most_steps: int = 200

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise SettingsError(
                "Target weights must not be negative, and one must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with a per-document sampling ``plan`` and per-domain token counts."""

    docs: DataFrame
    plan: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def rates(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` per row."""
        domains = F.array(*map(F.lit, self.target_tokens)).cast("array<string>")
        posteriors = F.map_from_arrays(domains, "posteriors").alias("posteriors")
        rows = _replicate_rows(self.plan, "n_rows")
        return rows.select("doc_id", "n_tokens", posteriors, "rate", "n_copies")

    def rows(self) -> DataFrame:
        """Return each document row, with all its columns, repeated ``n_copies`` times."""
        keyed_docs = self.docs.select(*document_key(), F.struct("*").alias("doc"))
        sampled = self.plan.filter("n_copies > 0").select(*DOCUMENT_KEY, "n_copies")
        return _replicate_rows(
            keyed_docs.join(disable_broadcast(sampled), DOCUMENT_KEY), "n_copies"
        ).select("doc.*")


def fit_mixture(docs: DataFrame, labelled: DataFrame, config: MixtureConfig) -> Mixture:
    """Train a classifier on ``labelled`` (``text``, ``domain``) and fit per-document sampling rates.

    A document gets ``floor(rate)`` copies, plus one if its seeded hash is below the fractional
    part. The weight of a domain with no examples is redistributed to the others; if no weighted
    domain has examples, every rate is the budget. Infeasible targets are matched as closely as the
    bounds allow. Null and empty texts have no tokens and a rate of 0. Rows with the same id
    (including null) and text are each counted and get the same number of copies.
    """
    classifier = DomainClassifier.fit(labelled, list(config.weights))
    scored = stored(classifier.posteriors(docs))
    corpus_tokens = _sum_domain_tokens(scored, F.lit(1.0), len(classifier.domains))
    weights = [config.weights[domain] for domain in classifier.domains]
    token_budget = config.budget * sum(corpus_tokens)
    targets = [token_budget * weight / (sum(weights) or 1) for weight in weights]

    residual_history = []
    expected = [
        min(config.budget, config.highest_rate) * tokens for tokens in corpus_tokens
    ]
    while any(targets) and len(residual_history) < config.most_steps:
        # With residuals weighted by 1 / corpus_tokens and rates by their tokens, the curvature is
        # at most 1 because posteriors sum to 1. A full step therefore never overshoots.
        residual_history.append(
            [
                (curr - target) / (n or 1)
                for curr, target, n in zip(expected, targets, corpus_tokens)
            ]
        )
        previous, expected = expected, _sum_domain_tokens(
            scored, _sampling_rate(residual_history, config), len(corpus_tokens)
        )
        if (
            max(abs(curr - prev) for curr, prev in zip(expected, previous))
            <= config.tolerance * token_budget
        ):
            break

    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_hash", F.lit(config.seed)), 11) / 2**53
    )
    plan = scored.withColumn("rate", _sampling_rate(residual_history, config))
    plan = plan.withColumn("n_copies", F.ceil(F.col("rate") - uniform))
    by_domain = (
        dict(zip(classifier.domains, tokens, strict=True))
        for tokens in (targets, expected)
    )
    return Mixture(docs, plan, *by_domain)


def _sampling_rate(
    residual_history: list[list[float]], config: MixtureConfig
) -> Column:
    """Return a document's sampling rate after one projected gradient step per list of residuals."""

    def clip_rate(rate: Column) -> Column:
        return F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(config.highest_rate)))

    def apply_step(rate: Column, residuals: Column) -> Column:
        gradient_terms = F.zip_with(
            "posteriors", residuals, lambda posterior, residual: posterior * residual
        )
        return clip_rate(
            F.aggregate(gradient_terms, rate, lambda acc, term: acc - term)
        )

    history = F.from_json(F.lit(json.dumps(residual_history)), "array<array<double>>")
    rate = F.aggregate(history, clip_rate(F.lit(float(config.budget))), apply_step)
    return F.when(F.col("n_tokens") > 0, rate).otherwise(0.0)


def _sum_domain_tokens(scored: DataFrame, rate: Column, n_domains: int) -> list[float]:
    tokens = (rate * F.col("n_tokens") * F.col("n_rows")).alias("tokens")
    shares = scored.select(tokens, F.posexplode("posteriors").alias("domain", "share"))
    totals = dict(
        shares.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("share"))).collect()
    )
    return [totals.get(domain, 0.0) for domain in range(n_domains)]


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), count_col))).drop(
        "copy"
    )
