"""Test the domain classifier on held-out documents and fitted sampling rates against targets."""

import random

import numpy as np
import pytest

from faultlake.errors import SettingsError
from faultlake.llm import queries
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.mixing import MixtureConfig, fit_mixture
from tests.llm.support import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    generate_words,
)
from tests.support import make_df

LABELLED_DDL = "text string, domain string"
VOCABULARY_BY_DOMAIN = {
    "law": generate_words(1, 50),
    "code": generate_words(2, 50),
    "chat": generate_words(3, 50),
}


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        [
            (" ".join(words * 9), domain)
            for domain, words in VOCABULARY_BY_DOMAIN.items()
        ],
        LABELLED_DDL,
    )


@pytest.fixture(scope="module")
def blended(spark):
    """Return documents skewed toward law, a third of them split evenly between two domains."""
    rng = random.Random(1)
    domain_mixes = [["law"]] * 4 + [
        ["code"],
        ["chat"],
        ["law", "code"],
        ["law", "chat"],
        ["code", "chat"],
    ]
    texts = [
        " ".join(
            word
            for domain in domain_mixes[i % 9]
            for word in rng.choices(VOCABULARY_BY_DOMAIN[domain], k=5 + i % 40)
        )
        for i in range(900)
    ]
    return make_documents_df(spark, enumerate(texts))


def tokens_by_domain(rows, weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col]
        * row.n_tokens
        * np.array([row.posteriors[domain] for domain in VOCABULARY_BY_DOMAIN])
        for row in rows
    )


def test_expected_tokens_match_targets_with_soft_assignments(blended, labelled):
    mixture = fit_mixture(
        blended, labelled, MixtureConfig({"law": 1, "code": 2, "chat": 1}, budget=0.8)
    )
    rows = mixture.rates().sort("doc_id").collect()
    targets = 0.8 * sum(row.n_tokens for row in rows) * np.array([0.25, 0.5, 0.25])
    assert rows[6].posteriors == pytest.approx(
        {"law": 0.5, "code": 0.5, "chat": 0}, abs=0.01
    )
    assert tokens_by_domain(rows, "rate") == pytest.approx(targets, rel=1e-3)
    assert list(mixture.expected_tokens.values()) == pytest.approx(targets, rel=1e-3)
    assert tokens_by_domain(rows, "n_copies") == pytest.approx(targets, rel=0.15)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    sampled_counts = dict(mixture.rows().groupBy("doc_id").count().collect())
    assert sampled_counts == {row.doc_id: row.n_copies for row in rows if row.n_copies}


def test_infeasible_targets_yield_optimal_rates_within_bounds(blended, labelled):
    mixture = fit_mixture(
        blended,
        labelled,
        MixtureConfig({"law": 0, "code": 9, "chat": 1}, highest_rate=2),
    )
    rows = mixture.rates().selectExpr("*", "1 AS once").collect()
    targets = np.array(list(mixture.target_tokens.values()))
    residuals = (tokens_by_domain(rows, "rate") - targets) / tokens_by_domain(
        rows, "once"
    )
    for row in rows:
        gradient = residuals @ [
            row.posteriors[domain] for domain in VOCABULARY_BY_DOMAIN
        ]
        assert np.clip(row.rate - gradient, 0, 2) == pytest.approx(row.rate, abs=1e-3)
    assert {0, 2} <= {row.rate for row in rows}


def test_true_language_shares_match_target_weights_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rates_df = queries.domain_mixture(spark, sample_dir).join(docs_df, "doc_id")
    rows = rates_df.join(labels_df, "doc_id", "left").collect()
    held_out = [row for row in rows if row.quality is None]
    assert np.mean([row.posteriors[row.lang] > 0.5 for row in held_out]) > 0.9
    total_tokens = sum(row.rate * row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_MIX.weights.items():
        tokens = sum(row.rate * row.n_tokens for row in rows if row.lang == language)
        assert tokens / total_tokens == pytest.approx(weight, abs=0.04)


@pytest.mark.parametrize(
    "examples", [[], [(generate_text(4), "law"), (None, "code"), ("stray", None)]]
)
def test_handles_edge_cases_and_missing_domains(spark, examples):
    docs_df = make_edge_case_documents(spark, "rate", "n_copies", "word", "copy")
    mixture = fit_mixture(
        docs_df,
        make_df(spark, examples, LABELLED_DDL),
        MixtureConfig({"law": 1, "code": 1}),
    )
    rates = sorted((row.n_tokens, row.rate) for row in mixture.rates().collect())
    assert rates == [(0, 0)] * 3 + [(60, 1)] * 6 + [(30_000, 1)]
    assert mixture.rows().schema == docs_df.schema and mixture.rows().count() == 7


def test_handles_empty_input_and_rejects_negative_weights(blended, labelled):
    assert (
        fit_mixture(blended.limit(0), labelled, MixtureConfig({"law": 1}))
        .rows()
        .isEmpty()
    )
    with pytest.raises(SettingsError):
        MixtureConfig({"law": -1, "code": 2})
