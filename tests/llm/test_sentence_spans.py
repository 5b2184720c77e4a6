"""Test repeated span removal against a sequential reference implementation and known results."""

import random

from faultlake.llm.sentence_spans import SpanConfig, remove_repeated_spans
from tests.llm.support import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    generate_words,
)


def run_repeated_span_removal(spark, texts, config=SpanConfig()):
    return (
        remove_repeated_spans(make_documents_df(spark, enumerate(texts)), config)
        .sort("doc_id")
        .collect()
    )


def test_span_removal_matches_sequential_reference(either_spark):
    rng = random.Random(5)
    sentence_pool = [
        generate_text(seed, rng.randint(1, 9)) + rng.choice(" \n") for seed in range(7)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(80)]
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                removed_indices |= {i, i + 1, i + 2}
            seen.add(span)
        retained = (
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        expected.append(("".join(retained), len(removed_indices)))
    rows = run_repeated_span_removal(
        either_spark, map("".join, corpus), SpanConfig(3, 1, 1000, passage_words=None)
    )
    assert [(row.text, row.n_removed_sentences) for row in rows] == expected


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(1)
    prefix = f"😀 {generate_text(2)}\n"
    texts = [
        f"{generate_text(3)} {passage}",
        f"{prefix}{passage.upper()}  {generate_text(4)}",
        passage,
        generate_text(5),
    ]
    first, second, duplicate, clean = run_repeated_span_removal(spark, texts)
    assert (first.text, first.removed, clean.text, duplicate.text) == (
        texts[0],
        [],
        texts[3],
        "",
    )
    assert second.text == prefix + generate_text(4)
    assert second.removed == [(len(prefix), len(prefix) + len(passage) + 2)]
    assert (second.n_removed_sentences, second.n_removed_chars) == (6, len(passage) + 2)


def test_deduplicates_long_sentence_but_not_short_sentences(spark):
    long_sentence = generate_text(1).replace(".", ",") + " at 3.5 m (see example.org)!"
    texts = [
        f"{generate_text(seed)} Yes. No. Maybe. {generate_text(seed + 9)} {long_sentence}"
        for seed in (2, 3)
    ]
    assert [row.text for row in run_repeated_span_removal(spark, texts)] == [
        texts[0],
        texts[1].removesuffix(long_sentence),
    ]


def test_deduplicates_passages_over_fifty_words_at_any_offset(spark):
    rng = random.Random(8)
    texts = []
    expected_words = []
    for seed in range(1, 200):
        period_rate = rng.choice([0, 0.03, 0.1])
        passage, *contexts = (
            [
                word + "." * (rng.random() < period_rate)
                for word in generate_words(1000 * part + seed, 51)
            ]
            for part in range(3)
        )
        texts += [
            " ".join(context[:i] + passage + context[i:])
            for context, i in zip(contexts, (9, 30))
        ]
        expected_words.append(set(contexts[1]))
    rows = run_repeated_span_removal(spark, texts)
    assert [row.text for row in rows[::2]] == texts[::2]
    for row, context in zip(rows[1::2], expected_words, strict=True):
        assert context <= set(row.text.split()) and len(row.text.split()) <= 102 - 15


def test_deduplicates_long_passages_regardless_of_line_wrapping(spark):
    texts = []
    for seed, widths in enumerate([(12, 60), (60, 12), (12, 7)] * 2):
        passage = generate_words(seed, 60) if seed < 3 else generate_text(seed).split()
        for width in widths:
            lines = (" ".join(passage[i : i + width]) for i in range(0, 60, width))
            texts.append("\n".join(lines))
    rows = run_repeated_span_removal(spark, texts)
    assert [row.text for row in rows[::2]] == texts[::2]
    assert all(len(row.text.split()) <= 60 - 25 for row in rows[1::2])


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "cuts", "removed", "first")
    input_rows = docs_df.collect()
    rows = remove_repeated_spans(docs_df).collect()
    expected = [
        (doc_id, "" if (doc_id, text) == (None, generate_text(4)) else text)
        for doc_id, text, *_ in input_rows
    ]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert all((row.doc, row.cuts, row.first) == ("own",) * 3 for row in rows)
    assert remove_repeated_spans(docs_df.limit(0)).isEmpty()
