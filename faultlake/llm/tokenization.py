"""SentencePiece encoding and decoding with deterministic BPE dropout.

Whether a merge is skipped depends only on the seed, the document and the merge. A retried task
therefore produces the same ids, while a different seed produces a different segmentation. Every
segmentation decodes to the original text. No shuffle is required.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.llm.arrays import iter_chunk_slices
from faultlake.llm.corpus import (
    id_sort_key,
    unused_column_name,
    text_or_empty,
    unpack_last_struct,
)
from faultlake.llm.pieces import Vocabulary
from faultlake.operators.sizing import repartition_if_small

_MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
_MODEL_FILE = "piece_bpe_32k.model"
_DECODE_BATCH_SIZE = 64


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int | Column = 0,
) -> DataFrame:
    """Tokenize ``docs``, adding ``token_ids``, ``n_tokens`` and the round-trip check ``lossless``.

    Each candidate merge is skipped with probability ``dropout``; 0 gives the model's standard
    segmentation and 1 gives character-level tokens. ``seed`` may be a column, such as a copy index.
    Texts are never truncated, and null or empty texts produce no tokens. Rows with the same id,
    text and seed get the same token ids. The new columns overwrite any of the same name.
    """
    if not 0 <= dropout <= 1:
        raise SettingsError(f"The dropout must lie between 0 and 1, not at {dropout}")
    vocabulary = load_vocabulary(model_path)

    def encode_chunk(texts: list[str], row_seeds: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, row_seeds.to_numpy(), dropout)
        lossless = [
            decoded == text
            for decoded, text in zip(vocabulary.decode(ids), texts, strict=True)
        ]
        columns = [ids, ids.value_lengths().cast(pa.int64()), pa.array(lossless)]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "n_tokens", "lossless"]
        )

    @F.arrow_udf("token_ids array<int>, n_tokens bigint, lossless boolean")
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, row_seeds in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield encode_chunk(
                    texts[chunk_slice].to_pylist(), row_seeds[chunk_slice]
                )

    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), id_sort_key(), text_or_empty())
    tokens = encode_udf(text_or_empty(), row_seed).alias(unused_column_name(docs))
    return unpack_last_struct(repartition_if_small(docs).select("*", tokens))


def decode(token_ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Null, control and unknown ids are skipped. Invalid
    UTF-8 bytes, for example from a truncated array, are replaced with U+FFFD.
    """
    vocabulary = load_vocabulary(model_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield pa.array(
                    vocabulary.decode(batch.slice(offset, _DECODE_BATCH_SIZE)),
                    pa.string(),
                )

    return decode_udf(token_ids)


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in the directory set by ``TOKENIZER_DIR``."""
    if _MODEL_DIR_ENV_VAR not in os.environ:
        raise SettingsError(f"Give the path of a model, or set {_MODEL_DIR_ENV_VAR}")
    return str(Path(os.environ[_MODEL_DIR_ENV_VAR], _MODEL_FILE))


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary. It is serialized with the job, so executors don't need the file."""
    return Vocabulary.from_model(Path(model_path or default_model_path()).read_bytes())
