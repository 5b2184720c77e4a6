"""Test quality ledger metrics against SQL, and policies and ablations against known results."""

import random

from faultlake.llm import quality_rules, queries
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.quality_rules import RULES, STRICT_POLICY, QualityPolicy, rule_mask
from faultlake.llm.statements import BASE_MEASURES_SQL
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    generate_words,
    write_tables,
)

# Synthetic low-quality texts, keyed by the rule that each one fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": "Just these four words.",
    "repeated_phrases": f"{generate_text(1, 10)} {generate_text(2, 20)} {generate_text(1, 10)}",
    "many_symbols": generate_text(3).replace(" ", "### "),
    "echoed_words": " ".join(f"{word} {word}" for word in generate_words(4, 20)) + ".",
    "shouting": generate_text(5).upper(),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "control_characters": generate_text(6).replace(".", "\x01\x02."),
    "repeated_lines": f"Home.\nHome.\n{generate_text(7)}",
    "odd_word_length": " ".join(word * 3 for word in generate_words(8, 20)) + ".",
    "one_word_dominates": " buy ".join(generate_words(9, 20)) + ".",
    "many_digits": " ".join(f"{word}12345" for word in generate_words(10, 20)) + ".",
    "mostly_bullets": "\n".join(f"• {generate_text(seed, 10)}" for seed in range(3)),
    "many_ellipses": generate_text(11) + "..",
    "unfinished_lines": generate_text(12).rstrip("."),
}


def test_metrics_match_sql_on_sample_data(spark, sample_dir):
    assert_leading_columns_match_sql(
        queries.quality_ledger(spark, sample_dir), BASE_MEASURES_SQL, sample_dir
    )


def test_metrics_match_sql_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"ab#   \n\x0b\xa0\x1f", "é😀", "\r\n", "a b a b a "]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)),
    ]
    data_dir = write_tables(
        tmp_path, documents=make_documents_df(spark, enumerate(texts))
    )
    assert_leading_columns_match_sql(
        queries.quality_ledger(spark, data_dir), BASE_MEASURES_SQL, data_dir
    )


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(spark):
    docs_df = make_documents_df(
        spark,
        enumerate([*(LOW_QUALITY_TEXTS[name] for name in RULES), generate_text(99)]),
    )
    evaluated_df = quality_rules.apply_policy(
        quality_rules.build_ledger(docs_df), STRICT_POLICY
    )
    *low_quality_rows, clean_row = evaluated_df.sort("doc_id").collect()
    for bit, (name, row) in enumerate(zip(RULES, low_quality_rows, strict=True)):
        assert (
            name in row.failed_rules.split(",")
            and row.failure_bits >> bit & 1
            and not row.kept
        )
    assert (clean_row.failure_bits, clean_row.failed_rules, clean_row.kept) == (
        0,
        "",
        True,
    )


def test_standard_policy_matches_labels(spark, sample_dir):
    labelled_df = queries.quality_ledger(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)
    assert sum(row.kept for row in rows if row.quality == 0) <= 1


def test_policies_and_ablations_require_only_persisted_ledger(spark, tmp_path):
    texts = [
        generate_text(1),
        LOW_QUALITY_TEXTS["shouting"],
        LOW_QUALITY_TEXTS["many_symbols"],
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
    ]
    quality_rules.build_ledger(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    combined_mask = rule_mask("shouting", "many_symbols")
    lenient_df = quality_rules.apply_policy(
        ledger_df, QualityPolicy("lenient-2", 0, combined_mask, tolerated=1)
    )
    assert [(row.kept, row.policy) for row in lenient_df.sort("doc_id").collect()] == [
        (kept, "lenient-2") for kept in (True, True, True, False)
    ]
    ablations = {
        row.rule: row[2:]
        for row in quality_rules.compute_rule_ablations(ledger_df).collect()
    }
    assert ablations.pop("shouting") == (2, 1, 60, rule_mask("shouting"), combined_mask)
    assert ablations.pop("many_symbols") == (
        2,
        1,
        60,
        rule_mask("many_symbols"),
        combined_mask,
    )
    assert set(ablations.values()) == {(0, 0, 0, None, None)}


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "n_words", "measures", "failure_bits")
    filtered_df = quality_rules.filter_by_policy(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        4,
        4,
        5,
        5,
        8,
    ]
    assert quality_rules.build_ledger(docs_df).filter("n_words = 0").count() == 3
    assert quality_rules.compute_rule_ablations(
        quality_rules.build_ledger(docs_df.limit(0))
    ).isEmpty()
