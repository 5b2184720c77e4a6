"""Test line fingerprints and fuzzy deduplication against a brute-force Python reference."""

import random
import re
from functools import cache

import pytest
import xxhash
from pyspark.sql import functions as F

from faultlake.llm import fuzzy_lines, linking
from faultlake.llm.corpus import stored
from faultlake.llm.fuzzy_lines import compute_simhashes, remove_fuzzy_lines
from tests.llm.support import (
    make_edge_case_documents,
    brute_force_components,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import make_df


def plain(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


@cache
def simhash(line: str) -> int | None:
    hashes = [
        xxhash.xxh64_intdigest(word, 42)
        for word in line.encode().split()
        if len(word) >= 4
    ]
    set_bits = (
        bit for bit in range(63) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in set_bits) if hashes else None


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def linked(one: str, other: str) -> bool:
    return 5 * edit_distance(one, other) <= max(len(one), len(other))


def run_fuzzy_line_removal(spark, texts):
    return (
        remove_fuzzy_lines(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )


def test_simhashes_match_reference(spark):
    lines = [plain(generate_text(size, size)) for size in (1, 2, 30, 40_000)]
    result_df = compute_simhashes(
        make_df(spark, list(enumerate(lines)), "item bigint, line string")
    )
    assert dict(result_df.collect()) == dict(enumerate(map(simhash, lines)))


def test_minhashes_match_unsigned_reference_without_widening_casts(spark):
    line = plain(generate_text(0, 40))
    lines_df = make_df(spark, [(0, line)], "item bigint, line string")
    minhashes_df = fuzzy_lines._compute_minhashes(lines_df, 0.8)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"

    ngrams = [(f" {line} "[i : i + 7],) for i in range(len(line) - 4)]
    hash_exprs = (f"hash(binary(gram), {part})" for part in range(4))
    ngram_hashes = (
        make_df(spark, ngrams, "gram string").selectExpr(*hash_exprs).collect()
    )
    rng, expected = random.Random(0), []
    factors = [rng.getrandbits(31) | 1 for _ in range(24)]
    for values in zip(*ngram_hashes, strict=True):
        minhashes = [
            min(value * factor % 2**32 for value in values) for factor in factors
        ]
        bit_planes = (
            sum((h >> bit & 1) << i for i, h in enumerate(minhashes))
            for bit in range(4)
        )
        expected.append(tuple(bit_planes))
    assert [row[-4:] for row in minhashes_df.sort("part").collect()] == expected
    assert (
        "cast(hash("
        not in minhashes_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_prefilter_reuses_shuffle_exchange(spark):
    texts = [
        plain(text)
        for text in (
            generate_text(2),
            replace_words(generate_text(2), 5),
            generate_text(3),
        )
    ]
    lines_df = make_df(spark, list(enumerate(texts)), "item bigint, line string")
    sketches_df = stored(
        fuzzy_lines._build_sketches(fuzzy_lines._compute_minhashes(lines_df, 0.8))
    )
    members_df = stored(lines_df.selectExpr("7L AS bucket", "item"))
    candidates_df = fuzzy_lines._prefilter_small_buckets(members_df, sketches_df, 0.8)
    assert candidates_df.collect() == [([0, 1],)]
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(bucket", plan)


def test_removed_lines_match_brute_force(either_spark):
    rng = random.Random(7)
    line_pool = [
        replace_words(generate_text(i % 6, 24), *rng.sample(range(24), i % 4))
        for i in range(70)
    ]
    line_pool += [
        " ".join(reversed(generate_text(0, 24).split())),
        "",
        "---",
        "It is.",
        "it IS",
        "Is it?",
    ]
    corpus = [rng.choices(line_pool, k=rng.randint(1, 6)) for _ in range(50)]
    components = brute_force_components(sorted(set(map(plain, line_pool))), linked)
    assert len(set(components.values())) < len(components) - 5

    seen, expected = set(), []
    for lines in corpus:
        removed_indices = []
        for index, line in enumerate(map(plain, lines)):
            if line and components[line] in seen:
                removed_indices.append(index)
            seen.add(components[line])
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected.append(
            ("\n".join(retained_lines), len(removed_indices), removed_indices)
        )
    assert [
        row[1:] for row in run_fuzzy_line_removal(either_spark, map("\n".join, corpus))
    ] == expected


def test_removes_most_single_word_variants_and_keeps_unrelated_lines(spark):
    originals = [generate_text(seed, 100) for seed in range(200)]
    variants = [replace_words(line, i % 100) for i, line in enumerate(originals)]
    first, second = run_fuzzy_line_removal(
        spark, ["\n".join(originals), "\n".join(variants)]
    )
    assert first.n_removed_lines == 0 and second.n_removed_lines >= 160


def test_recall_against_edit_similarity_ground_truth(spark):
    # The lines and their corruptions are synthetic.
    rng = random.Random(3)
    pairs = [("it is as it was", "it is as it has")]
    for seed in range(300):
        size = (2, 5, 9, 20, 40)[seed % 5]
        line = plain(generate_text(seed, size))
        typo_positions = rng.sample(range(len(line)), max(len(line) // 20, 1))
        mistyped = "".join(
            "0" if i in typo_positions else char for i, char in enumerate(line)
        )
        reworded = replace_words(line, *rng.sample(range(size), -(-size // 7)))
        pairs.append((line, mistyped if seed % 2 else reworded))
    similar_indices = {i for i, pair in enumerate(pairs) if linked(*pair)}
    first, second = run_fuzzy_line_removal(
        spark, map("\n".join, zip(*pairs, strict=True))
    )
    assert (
        first.n_removed_lines == 0
        and {0} <= set(second.removed_lines) <= similar_indices
    )
    assert second.n_removed_lines >= 0.99 * len(similar_indices) > 200


@pytest.fixture
def buckets_to_link(spark, monkeypatch):
    """Return a function that captures the bucket sizes passed to a stubbed ``linked_groups``."""
    sizes = []

    def stub_linked_groups(members_df, values_df, similarity):
        sizes.extend(size for _, size in members_df.groupBy("bucket").count().collect())
        raise InterruptedError

    def get_bucket_sizes(lines):
        monkeypatch.setattr(fuzzy_lines, "linked_groups", stub_linked_groups)
        with pytest.raises(InterruptedError):
            run_fuzzy_line_removal(spark, lines)
        return sizes

    return get_bucket_sizes


def test_prefilter_emits_near_duplicates_once_and_prunes_non_matches(
    buckets_to_link, monkeypatch
):
    # With so few lines, any sampled bucket would be treated as a hot key and bypass the prefilter.
    monkeypatch.setattr(linking, "_SAMPLED_SHARE", 0.0)
    # Synthetic lines with the same words and n-grams but very different lengths.
    non_matches = [" ".join([generate_text(1, 30)] * repeats) for repeats in (2, 4, 8)]
    assert buckets_to_link(
        [generate_text(2), replace_words(generate_text(2), 5), *non_matches]
    ) == [2]


def test_large_buckets_bypass_prefilter(buckets_to_link, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_SMALL_BUCKET", 2)
    assert (
        buckets_to_link(
            [" ".join([generate_text(1, 30)] * repeats) for repeats in (2, 4, 8)]
        )
        == [3] * 52
    )


def test_edit_distance_bounds_are_valid_and_classify_long_lines(spark):
    # The lines and their corruptions are synthetic.
    rng = random.Random(5)
    pairs = [("", "ab"), ("ab", ""), ("ab " * 60, "ab " * 70)]
    for seed in range(30):
        line = (
            plain(generate_text(seed, rng.randint(1, 40)))
            .replace("e", "é")
            .replace("q", "𠀀")
        )
        edited_chars = list(line)
        for _ in range(seed):
            start = rng.randrange(len(line))
            edited_chars[start : start + rng.randint(0, 9)] = "ñx"[
                seed % 2
            ] * rng.randint(0, 9)
        pairs.append((line, "".join(edited_chars)))
    long_line = plain(generate_text(0, 1000))
    long_pairs = [
        (long_line, replace_words(long_line, *range(3, 1000, 10))),
        ("orat " * 1000, "rend " * 1000),
    ]
    pairs_df = make_df(spark, pairs + long_pairs, "one string, other string")
    bound_fns = (
        fuzzy_lines._edit_distance_lower_bound,
        fuzzy_lines._edit_distance_upper_bound,
    )
    rows = pairs_df.select(
        "*", *(fn(pairs_df.one, pairs_df.other) for fn in bound_fns)
    ).collect()
    bounds = {row[:2]: row[2:] for row in rows}
    assert all(
        bounds[pair][0] <= edit_distance(*pair) <= bounds[pair][1] for pair in pairs
    )
    assert (
        bounds[long_pairs[0]][1] <= len(long_line) / 5
        and bounds[long_pairs[1]][0] == 3000
    )


def test_buckets_shared_by_near_duplicates_collapse_to_one(spark, monkeypatch):
    monkeypatch.setattr(linking, "_SAMPLED_SHARE", 0.0)
    texts = [
        plain(text)
        for text in (
            generate_text(2),
            replace_words(generate_text(2), 5),
            generate_text(3),
        )
    ]
    lines_df = make_df(spark, list(enumerate(texts)), "item bigint, line string")
    buckets_df, _ = fuzzy_lines._build_buckets_and_sketches(
        lines_df, lines_df.select("item"), fuzzy_lines.LineMatchConfig()
    )
    members = buckets_df.select("bucket", "item").collect()
    assert len(members) > 20 and sorted(item for _, item in set(members)) == [0, 1]


def test_merges_only_small_buckets_with_identical_members(spark):
    # All items share bucket -1. Each pair shares two buckets, plus a third with the adjacent pair.
    items_df = spark.range(60_000).toDF("item")
    keys = F.expr(
        "array(-1, item div 2 * 3, item div 2 * 3 + 1, item div 4 * 3 + 2, -2 - item)"
    )
    members_df = fuzzy_lines._find_shared_buckets(items_df, keys).distinct()
    buckets_df = members_df.groupBy("bucket", "size").agg(F.count("*").alias("members"))
    bucket_counts = buckets_df.groupBy("size", "members").count().collect()
    assert set(bucket_counts) == {(None, 60_000, 1), (2, 2, 30_000), (4, 4, 15_000)}


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "line", "gone", "removed_lines")
    input_rows = docs_df.collect()
    rows = remove_fuzzy_lines(docs_df).collect()
    expected = [
        (doc_id, "" if (doc_id, text) == (None, generate_text(4)) else text)
        for doc_id, text, *_ in input_rows
    ]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert all((row.doc, row.line, row.gone) == ("own",) * 3 for row in rows)
    assert remove_fuzzy_lines(docs_df.limit(0)).isEmpty()
