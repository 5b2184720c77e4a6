"""Text metrics used by the quality rules, computed in a single pass."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlake.llm.arrays import (
    EncodedSegments,
    lines_of,
    iter_chunk_slices,
    mix64,
    window_hashes,
    split_words,
)

# Words are delimited by ASCII whitespace. Only lines containing at least one word are counted.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_echo_words": "words equal to the word before",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of several characters in capitals",
    "n_top_word": "occurrences of the most frequent word",
    "n_digits": "ASCII digits",
    "n_controls": "ASCII control characters other than white space",
    "n_lines": "lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_closed_lines": "lines that end as a sentence does",
}

_REPEAT_WINDOW = 5
_COUNTED_BYTES = {
    "n_symbols": list(b"#*$%&|<>"),
    "n_digits": list(b"0123456789"),
    "n_controls": [*range(9), *range(14, 32), 127],
}
_LINE_COUNT_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•‣◦▪]",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
    "n_closed_lines": r"""[.!?。！？]["'”’»)]*\s*$""",
}


def compute_text_measures(text: Column) -> Column:
    """Return a struct of all ``MEASURES`` computed over the full text, which must not be null."""
    return F.arrow_udf(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASURES)
    )(text)


def _measure_batch(texts: pa.Array) -> pa.Array:
    results = []
    for chunk_slice in iter_chunk_slices(texts):
        chunk = texts[chunk_slice]
        counts = (
            _compute_word_counts(chunk)
            | _compute_byte_counts(chunk)
            | _compute_line_counts(chunk)
        )
        columns = [counts[name].astype(np.int64) for name in MEASURES]
        results.append(pa.StructArray.from_arrays(columns, list(MEASURES)))
    return pa.concat_arrays(results)


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    lengths = pc.utf8_length(words.distinct)
    is_all_caps = pc.and_(pc.utf8_is_upper(words.distinct), pc.greater(lengths, 1))
    text_word_keys = words.owners << 32 | words.ids
    unique_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, unique_keys >> 32, frequencies)
    return {
        "n_words": np.bincount(words.owners, minlength=n_texts),
        "word_chars": _sum_per_text(words, lengths, n_texts),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=n_texts
        ),
        "n_echo_words": np.bincount(
            words.owners[1:][np.diff(text_word_keys) == 0], minlength=n_texts
        ),
        "n_letter_words": _sum_per_text(
            words, pc.match_substring_regex(words.distinct, r"\pL"), n_texts
        ),
        "n_capital_words": _sum_per_text(words, is_all_caps, n_texts),
        "n_top_word": top_word_counts,
    }


def _in_repeated_window(words: EncodedSegments) -> np.ndarray:
    """Flag words in repeated windows. Candidates are found by hash, then verified by word id."""
    text_word_keys = (words.owners << 32 | words.ids).view(np.uint64)
    hashes = window_hashes(mix64(text_word_keys), _REPEAT_WINDOW)
    starts = np.flatnonzero(pd.Series(hashes).duplicated(keep=False))
    starts = starts[words.owners[starts] == words.owners[starts + _REPEAT_WINDOW - 1]]
    positions = starts[:, None] + np.arange(_REPEAT_WINDOW)
    candidates = pd.DataFrame(
        np.column_stack([words.owners[starts], words.ids[positions]])
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[positions[candidates.duplicated(keep=False).to_numpy()]] = True
    return is_repeated


def _compute_byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    return {
        name: histograms[:, values].sum(axis=1)
        for name, values in _COUNTED_BYTES.items()
    }


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, n_texts = lines_of(texts), len(texts)
    n_lines = np.bincount(lines.owners, minlength=n_texts)
    n_distinct = np.bincount(
        np.unique(lines.owners << 32 | lines.ids) >> 32, minlength=n_texts
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct} | {
        name: _sum_per_text(
            lines, pc.match_substring_regex(lines.distinct, pattern), n_texts
        )
        for name, pattern in _LINE_COUNT_PATTERNS.items()
    }


def _sum_per_text(
    segments: EncodedSegments, values: pa.Array, n_texts: int
) -> np.ndarray:
    """Sum ``values``, which has one entry per distinct segment, over each text's segments."""
    return np.bincount(
        segments.owners, values.to_numpy(zero_copy_only=False)[segments.ids], n_texts
    )
