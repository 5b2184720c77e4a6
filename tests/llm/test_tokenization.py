"""Test tokenization against the SentencePiece library, and round trips at any dropout rate."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.llm import pieces, queries
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.tokenization import (
    decode,
    default_model_path,
    encode,
    load_vocabulary,
)
from tests.llm.support import make_edge_case_documents, make_documents_df, generate_text

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("the in\n\r▁é😀-<s>", max_size=200), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.sampled_from([0, 0.1, 0.5, 1]))
def test_encode_decode_round_trip(vocabulary, library, texts, dropout):
    ids = vocabulary.encode(texts, np.arange(len(texts)), dropout)
    assert vocabulary.decode(ids) == texts
    assert [library.decode(sequence) for sequence in ids.to_pylist()] == texts
    if dropout == 0 and "▁" not in "".join(texts):
        assert ids.to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_without_dropout(spark, sample_dir, library):
    rows = encode(
        read_corpus_table(spark, sample_dir, "documents"), dropout=0
    ).collect()
    assert [row.token_ids for row in rows] == library.encode([row.text for row in rows])


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6])
def test_vectorized_encoding_matches_heap_based_encoding(
    vocabulary, monkeypatch, dropout
):
    texts = [generate_text(1, 300), "the  other   thing", "ab" * 400, " " * 200]
    keys = np.array([5, -6, 2**62, 0])
    batch_ids = vocabulary.encode(texts, keys, dropout).to_pylist()
    monkeypatch.setattr(pieces, "_LONG_RUN", 0)
    for text, key, ids in zip(texts, keys, batch_ids, strict=True):
        assert vocabulary.encode([text], np.array([key]), dropout).to_pylist() == [ids]


def test_merge_skip_rate_matches_dropout(vocabulary):
    keys = np.random.default_rng(0).integers(2**63, size=20_000)
    lengths = vocabulary.encode(["a"] * len(keys), keys, 0.1).value_lengths().to_numpy()
    assert np.mean(lengths == 2) == pytest.approx(0.1, abs=0.01)
    assert len(vocabulary.encode(["nothing merges"], keys[:1], 1)[0]) == 15


def test_encoding_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(i, generate_text(i % 3)) for i in range(9)])
    baseline, repartitioned, reseeded = (
        [tuple(row.token_ids) for row in encode(df, seed=seed).sort("doc_id").collect()]
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned and len({*baseline, *reseeded}) == 18


def test_query_encodes_all_documents_losslessly(spark, sample_dir):
    tokens_df = queries.dropout_tokens(spark, sample_dir)
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    matched_df = tokens_df.join(docs_df, "doc_id").filter(
        decode("token_ids") == F.col("text")
    )
    assert (
        matched_df.filter("lossless AND n_tokens = size(token_ids)").count()
        == docs_df.count()
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, 264, NULL, -5, 99999, 2)), (array(229))"
    )
    assert [text for (text,) in ids_df.select(decode("col1")).collect()] == [
        "",
        "",
        "a",
        "�",
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "token_ids")
    rows = encode(docs_df).collect()
    assert len(rows) == 10 and all(row.lossless and row.doc == "own" for row in rows)
    assert [row.token_ids for row in rows if row.doc_id in (1, 2)] == [[], []]
    assert len({tuple(row.token_ids) for row in rows if row.doc_id == 4}) == 1
    assert encode(docs_df.limit(0)).isEmpty()
    with pytest.raises(SettingsError):
        encode(docs_df, dropout=1.5)
