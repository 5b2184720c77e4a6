"""Deduplicate passages by hashing a sliding window of sentences.

Duplicate detection shuffles only hashes and offsets; the text is shuffled once, to remove spans.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.llm.arrays import lengths_to_offsets, iter_chunk_slices, window_hashes
from faultlake.llm.corpus import (
    DOCUMENT_KEY,
    salted_shuffle_join,
    select_keyed_texts,
    stored,
    join_document_results,
)
from faultlake.operators.sizing import repartition_if_small
from faultlake.storage.scratch import snapshot_with_cleanup

# A sentence ends at a line break or at end punctuation before whitespace, which it includes.
_SENTENCE_PATTERN = re.compile(
    r"""(?=.)\s*+
    (?: [^.!?。！？\n]++ | [.!?]++(?!["'”’»)]*+(?:\s|\Z)) )*+
    [.!?。！？]*+ ["'”’»)]*+ \s*+""",
    re.VERBOSE | re.DOTALL,
)
_END_MARKS = tuple(".!?。！？")
_CLOSERS = "\"'”’»)"
_WORD_PATTERN = re.compile(r"\S+")
_RANKED_WORDS = 3
_HASH_COLUMNS = ["high", "low"]
_SPAN_COLUMNS = [*_HASH_COLUMNS, "first", "last", "start", "end"]


@dataclass(frozen=True)
class SpanConfig:
    """Span sizing. A span starts at each sentence and normally covers ``sentences`` sentences.

    It is extended until it has ``fewest_words`` words, because short sentences repeat by chance.
    It ends early once it has ``ample_words``, so passages of a few long sentences are detected too.

    A passage pasted into the middle of long sentences may contain no complete span. Such regions
    fall back to spans of half ``passage_words`` words, so every duplicate passage longer than
    ``passage_words`` is detected. These regions are identified by punctuation alone, so line
    wrapping has no effect. If ``passage_words`` is None, only whole sentences are removed.
    """

    sentences: int = 3
    fewest_words: int = 15
    ample_words: int = 20
    passage_words: int | None = 50

    def of_text(self, text: str) -> np.ndarray:
        """Return a row per span: 128-bit hash, first and last whole sentence, start and end."""
        sentences = _SENTENCE_PATTERN.findall(text)
        sentence_words = [sentence.lower().split() for sentence in sentences]
        words = list(chain.from_iterable(sentence_words))
        bounds = lengths_to_offsets(list(map(len, sentence_words)))
        spans = self._sentence_runs(bounds)
        if self.passage_words and len(words) > self.passage_words:
            # A duplicate may be wrapped differently, so also add spans that ignore line breaks.
            has_end_mark = [
                sent.rstrip().rstrip(_CLOSERS).endswith(_END_MARKS)
                for sent in sentences
            ]
            unwrapped_spans = self._sentence_runs(
                bounds[[True, *has_end_mark[:-1], True]]
            )
            spans = np.concatenate(
                [spans, unwrapped_spans, self._runs_between(unwrapped_spans, words)]
            )
            spans = spans[np.unique(spans @ [len(words) + 1, 1], return_index=True)[1]]
        hashes = b"".join(
            xxhash.xxh3_128_digest(" ".join(words[start:end]).encode())
            for start, end in spans.tolist()
        )

        sentence_idx = np.searchsorted(bounds, spans, "right") - 1
        char_offsets = lengths_to_offsets(list(map(len, sentences)))[sentence_idx]
        word_idx = spans - bounds[sentence_idx]
        for i in np.unique(sentence_idx[word_idx > 0]):
            word_starts = np.array(
                [word.start() for word in _WORD_PATTERN.finditer(sentences[i])]
            )
            is_mid_sentence = (sentence_idx == i) & (word_idx > 0)
            char_offsets[is_mid_sentence] += word_starts[word_idx[is_mid_sentence]]
        hash_halves = np.frombuffer(hashes, np.int64).reshape(-1, 2)
        return np.column_stack(
            [
                hash_halves,
                np.searchsorted(bounds, spans[:, 0]),
                sentence_idx[:, 1] - 1,
                char_offsets,
            ]
        )

    def _sentence_runs(self, bounds: np.ndarray) -> np.ndarray:
        """Return each span's start and end word offsets, given the sentence boundaries."""
        min_ends, early_ends = (
            np.searchsorted(bounds, bounds[:-1] + n_words)
            for n_words in (self.fewest_words, self.ample_words)
        )
        ends = np.maximum(
            min_ends,
            np.minimum(np.arange(len(early_ends)) + self.sentences, early_ends),
        )
        ends = ends[ends < len(bounds)]
        return np.column_stack([bounds[: len(ends)], bounds[ends]])

    def _runs_between(self, spans: np.ndarray, words: list[str]) -> np.ndarray:
        """Return a fallback span for every passage that strictly contains none of ``spans``.

        As in winnowing (Schleimer et al., 2003), each span starts at the minimum n-gram hash, so
        identical passages select identical spans and adjacent passages usually share one.
        """
        passage_len = self.passage_words + 1
        span_len = self.passage_words // 2
        passage_starts = np.arange(len(words) - passage_len + 1)
        next_end = np.append(spans[:, 1], len(words))[
            np.searchsorted(spans[:, 0], passage_starts, "right")
        ]
        uncovered_starts = passage_starts[next_end >= passage_starts + passage_len]
        ngram_hashes = window_hashes(
            np.fromiter(map(len, words), np.uint64), _RANKED_WORDS
        )
        min_hash_offsets = sliding_window_view(
            ngram_hashes, passage_len - span_len + 1
        )[uncovered_starts].argmin(axis=1)
        return np.unique(uncovered_starts + min_hash_offsets)[:, None] + [0, span_len]

    def of_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of texts to batches of spans, preserving the document key."""
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                spans = [
                    self.of_text(text)
                    for text in batch["text"][chunk_slice].to_pylist()
                ]
                row_indices = np.repeat(np.arange(len(spans)), list(map(len, spans)))
                keys = [
                    batch[name][chunk_slice].take(row_indices) for name in DOCUMENT_KEY
                ]
                yield pa.record_batch(
                    [*keys, *np.concatenate(spans).T], [*DOCUMENT_KEY, *_SPAN_COLUMNS]
                )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``docs`` the sentences covered by any duplicate of an earlier span.

    The earlier span may be in a previous document or in the same one. Matching ignores case and
    whitespace differences, except that a line break also ends a sentence. ``text`` is replaced by
    the remaining text, verbatim. ``removed`` lists the ``start`` and ``end`` of each removed range
    in code points of the original text, and ``n_removed_sentences`` and ``n_removed_chars`` hold
    the totals. These columns overwrite any existing columns of the same name.

    Every row is returned. Null and empty texts are unchanged, and long texts are not truncated.
    Null ids sort last. Rows with the same id and text count as one document, not as duplicates.
    """
    text = F.col("doc.text")
    removed_ranges = F.col("cuts")
    retained_segments = F.zip_with(
        F.array_prepend(removed_ranges["end"], 0),
        F.array_append(removed_ranges["start"], F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    columns = {
        "text": F.when(removed_ranges.isNull(), text).otherwise(
            F.array_join(retained_segments, "")
        ),
        "n_removed_sentences": F.coalesce("sentences", F.lit(0)),
        "n_removed_chars": F.coalesce("chars", F.lit(0)),
        "removed": F.coalesce(removed_ranges, F.array()),
    }
    removals = snapshot_with_cleanup(
        docs.sparkSession,
        lambda: _merge_overlapping_spans(_find_repeated_spans(docs, config)),
    )
    return join_document_results(docs, removals, columns)


def _find_repeated_spans(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Find duplicates of earlier spans, first counting by half the hash to prune unique spans."""
    schema = ", ".join(f"{name} bigint" for name in [*DOCUMENT_KEY, *_SPAN_COLUMNS])
    spans = stored(
        select_keyed_texts(repartition_if_small(docs)).mapInArrow(
            config.of_batches, schema
        )
    )
    candidate_hashes = stored(
        spans.groupBy("high").count().filter("count > 1").select("high")
    )
    candidates = stored(
        salted_shuffle_join(spans, candidate_hashes, ["high"], "left_semi")
    )
    position = F.struct(*DOCUMENT_KEY, "start")
    first_occurrences = candidates.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("original")
    )
    return salted_shuffle_join(candidates, first_occurrences, _HASH_COLUMNS).filter(
        position > F.col("original")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans and collect the ranges per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    starts_new_range = F.col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_range_id = spans.withColumn("cut", F.count_if(starts_new_range).over(window))
    merged_ranges = with_range_id.groupBy(*DOCUMENT_KEY, "cut").agg(
        F.min("start").cast("int").alias("start"),
        F.max("end").cast("int").alias("end"),
        F.greatest(F.max("last") - F.min("first") + 1, F.lit(0)).alias("sentences"),
    )
    return merged_ranges.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"),
        F.sum("sentences").alias("sentences"),
        F.sum(F.col("end") - F.col("start")).alias("chars"),
    )
