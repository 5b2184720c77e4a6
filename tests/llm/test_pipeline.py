"""Test the five pipeline stages end to end on injected defects, edge cases and empty input."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultlake.llm.tokenization import decode
from faultlake.storage.scratch import snapshot
from tests.llm.support import (
    make_edge_case_documents,
    replace_words,
    generate_words,
    write_tables,
)
from tests.support import make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_DDL = "doc_id bigint, quality bigint, toxic bigint"


def run_pipeline_stages(spark, docs_df, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = snapshot(stage(spark, docs_df, data_dir))
    return outputs


def test_each_stage_removes_its_injected_defect(spark, tmp_path):
    # Two synthetic languages, each with its own vocabulary.
    rng = random.Random(1)
    vocabularies = (generate_words(1, 80), generate_words(2, 80))
    texts = {
        i: " ".join(rng.choices(vocabularies[i < 20], k=100)) + "." for i in range(120)
    }
    texts |= {
        200: "Too short.",
        201: texts[1].replace(" ", "  "),
        202: replace_words(texts[2], 50),
    }
    rows = [
        (i, text, "de" if i < 20 else "en", None, len(text))
        for i, text in texts.items()
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_DDL)
    data_dir = write_tables(
        tmp_path, labels=make_df(spark, [(i, 1, 0) for i in texts], LABELS_DDL)
    )

    *stage_dfs, tokens_df = run_pipeline_stages(spark, docs_df, data_dir).values()
    assert all(df.schema == docs_df.schema for df in stage_dfs)
    ids = [sorted(row.doc_id for row in df.collect()) for df in (*stage_dfs, tokens_df)]
    assert ids[:3] == [
        [*range(120), *injected_ids] for injected_ids in ([201, 202], [202], [])
    ]
    assert sum(doc_id < 20 for doc_id in ids[3]) / len(ids[3]) == pytest.approx(
        1 / 3, abs=0.06
    )
    assert ids[4] == ids[3]
    encoded = tokens_df.withColumn("text", decode("token_ids")).collect()
    assert all(row.text == texts[row.doc_id] for row in encoded)
    assert len({tuple(row.token_ids) for row in encoded}) == len(encoded)


def test_all_stages_handle_edge_cases(spark, tmp_path):
    docs_df = make_edge_case_documents(spark, "count", "copy", "domain").withColumn(
        "lang", F.lit("en")
    )
    data_dir = write_tables(
        tmp_path, labels=make_df(spark, [(4, 1, 0), (5, None, None)], LABELS_DDL)
    )
    tokens_df = run_pipeline_stages(spark, docs_df, data_dir)["tokenization"]
    assert sorted(row.doc_id or 0 for row in tokens_df.collect()) == [0, 4, 5, 5, 8]


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    tables = {
        "documents": make_df(spark, [], DOCUMENTS_DDL),
        "labels": make_df(spark, [], LABELS_DDL),
    }
    tokens_df = corpus_pipeline.run(spark, write_tables(tmp_path, **tables))
    assert tokens_df.columns == ["doc_id", "copy", "token_ids", "n_tokens", "lossless"]
    assert tokens_df.isEmpty()
