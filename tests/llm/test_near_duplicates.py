"""Test ProbMinHash against exact probability Jaccard, and clustering against brute force."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from faultlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from faultlake.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.llm.support import (
    make_edge_case_documents,
    brute_force_components,
    make_documents_df,
    replace_words,
    generate_text,
)


def reference_probability_jaccard(x: Counter, y: Counter) -> Fraction:
    weights = Counter((x[key], y[key]) for key in x | y)
    return sum(
        n
        / sum(
            m * max(Fraction(xj, xi), Fraction(yj, yi))
            for (xj, yj), m in weights.items()
        )
        for (xi, yi), n in weights.items()
        if xi and yi
    )


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


@pytest.mark.parametrize("seed", range(8))
def test_signatures_approximate_probability_jaccard(seed):
    rng = np.random.default_rng(seed)
    hashes = rng.integers(2**63, size=40).astype(np.uint64)
    bags = [
        np.sort(np.repeat(hashes, rng.zipf(1.7, 40) % 50 - 1 + (np.arange(40) < 3)))
        for _ in "xy"
    ]
    expected = float(
        reference_probability_jaccard(*(Counter(bag.tolist()) for bag in bags))
    )
    assert probability_jaccard(*bags) == pytest.approx(expected)
    signature_x, signature_y = compute_signatures(bags, 8192, seed)
    assert np.mean(signature_x == signature_y) == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching():
    bags = build_shingle_bags(
        pa.array([generate_text(1, 500), "", "two words", generate_text(2, 20)]), 5
    )
    unbatched = np.concatenate([compute_signatures([bag], 64, 0) for bag in bags])
    assert (compute_signatures(bags, 64, 0) == unbatched).all()


def test_clusters_match_brute_force(either_spark):
    rng = random.Random(3)
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(60)
    ]
    texts += [
        replace_words(generate_text(3, 100), *range(5, 10 * steps, 10))
        for steps in range(8)
    ]
    texts += [
        f"{passage} {generate_text(100 + i, rng.randint(5, 30))}" for i in range(40)
    ]
    texts += [
        generate_text(4),
        generate_text(4).upper().replace(" ", "\n"),
        generate_text(5),
        "one two",
        "One  two",
        "two",
    ]
    # These texts share all shingles, but the weights differ too much for them to match.
    texts += [
        f"{generate_text(6)}{' and so on and on' * repeats}" for repeats in (2, 200)
    ]
    rng.shuffle(texts)
    bags = list(map(shingles, texts))
    expected = brute_force_components(
        range(len(texts)),
        lambda i, j: reference_probability_jaccard(bags[i], bags[j]) >= Fraction(4, 5),
    )
    cluster_sizes = Counter(expected.values())
    clusters_df = cluster_near_duplicates(
        make_documents_df(either_spark, enumerate(texts))
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in expected.items()
    ]
    assert max(cluster_sizes.values()) > 20 and len(cluster_sizes) > 20


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        generate_text(2, 104),
        " ".join(generate_text(2, 104).split()[:83]),
    ]
    rows = (
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [row.class_id for row in rows] == [0, 0, 2, 3]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "item", "row", "repeat", "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        5,
        5,
        8,
    ]
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()
