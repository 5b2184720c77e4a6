"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents with identical shingles are first deduplicated into one item, so exact copies add no
further cost. Items whose signatures match in a band are candidates, and only candidates have their
shingles stored and compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.statistics import array_sum, let_bind
from faultlake.llm.arrays import build_list_array, iter_chunk_slices, mix64
from faultlake.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    disable_broadcast,
    salted_shuffle_join,
    select_keyed_texts,
    select_one_row_per_key,
    stored,
    text_or_empty,
)
from faultlake.llm.linking import linked_groups, filter_shared_buckets
from faultlake.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from faultlake.operators.sizing import repartition_if_small
from faultlake.storage.scratch import snapshot_with_cleanup

# Prevents rounding error from rejecting a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9
_PARITY_BITS = 4096
_VALUE_SCHEMA = "item bigint, value struct<bag: array<bigint>, buckets: array<bigint>>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability ``(1 - s**rows)**bands``: by default 6 in
    100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle digest and one bucket key per signature band."""
        return pa.concat_arrays(
            [self._sketch(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, self.shingle_words)
        registers = compute_signatures(bags, self.bands * self.rows, self.seed)
        registers = mix64(registers + np.arange(registers.shape[1], dtype=np.uint64))
        band_keys = registers.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        columns = {
            "digest": pa.array([xxhash.xxh3_128_digest(bag.tobytes()) for bag in bags]),
            "buckets": build_list_array(band_keys, [self.bands] * len(bags)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def bags(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of ``item``, ``text`` and ``buckets`` to ``item`` and ``value``."""
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                bags = build_shingle_bags(batch["text"][chunk], self.shingle_words)
                bag_array = build_list_array(
                    np.concatenate(bags).view(np.int64), list(map(len, bags))
                )
                value = pa.StructArray.from_arrays(
                    [bag_array, batch["buckets"][chunk]], ["bag", "buckets"]
                )
                yield pa.record_batch({"item": batch["item"][chunk], "value": value})

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose bags ``one`` and ``other`` meet the similarity threshold."""
        for batch in batches:
            similarities = [
                probability_jaccard(left.values.to_numpy(), right.values.to_numpy())
                for left, right in zip(batch["one"], batch["other"], strict=True)
            ]
            is_similar = np.array(similarities) >= self.threshold - _FLOAT_TOLERANCE
            yield batch.select(["source", "target"]).filter(is_similar)


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    Two documents are linked if the probability Jaccard similarity of their count-weighted shingles
    meets the threshold. A cluster is a connected component; its first document is kept and supplies
    the ``class_id``. Case and whitespace differences are ignored. Null texts, empty texts and texts
    shorter than a shingle are linked only to exact matches. Null ids sort last, rows with the same
    id and text get the same result, and other columns are not read.
    """
    columns = ["doc_id", "class_id", "class_size", "kept"]
    return snapshot_with_cleanup(
        docs.sparkSession, lambda: _assign_clusters(docs, config).select(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`."""
    kept_keys = snapshot_with_cleanup(
        docs.sparkSession,
        lambda: _assign_clusters(docs, config).filter("kept").select(*DOCUMENT_KEY),
    )
    return select_one_row_per_key(docs, kept_keys)


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    sketch_udf = F.arrow_udf(config.sketch, "digest binary, buckets array<bigint>")
    sketches = stored(
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", *document_key(), sketch_udf(text_or_empty()).alias("sketch"))
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            "sketch.*",
            F.monotonically_increasing_id().alias("row")
        )
    )
    representatives = stored(sketches.groupBy("digest").agg(F.min("row").alias("item")))
    items = sketches.withColumnRenamed("row", "item").join(
        disable_broadcast(representatives), "item", "left_semi"
    )
    items = stored(items.select("item", *DOCUMENT_KEY, "buckets"))
    members = filter_shared_buckets(
        items.select(F.explode("buckets").alias("bucket"), "item")
    )

    candidates = items.join(disable_broadcast(members), "item", "left_semi")
    texts = (
        select_keyed_texts(docs)
        .join(disable_broadcast(candidates), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    values = stored(
        texts.select("item", "text", "buckets").mapInArrow(config.bags, _VALUE_SCHEMA)
    )
    groups = linked_groups(members, values, _BagSimilarity(config))

    digest_groups = representatives.join(disable_broadcast(groups), "item", "left")
    digest_groups = digest_groups.select(
        "digest", F.coalesce("group", "item").alias("group")
    )
    assignments = salted_shuffle_join(
        sketches.select("doc_id", *DOCUMENT_KEY, "digest"), digest_groups, ["digest"]
    )
    assignments = stored(assignments.drop("digest"))
    sort_key = F.struct(*DOCUMENT_KEY, "doc_id")
    clusters = assignments.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return salted_shuffle_join(assignments, clusters, ["group"]).withColumns(
        {"class_id": F.col("first.doc_id"), "kept": sort_key == F.col("first")}
    )


@dataclass(frozen=True)
class _BagSimilarity:
    hashing: MinHashConfig

    def alike(self, pairs: DataFrame) -> DataFrame:
        bags = pairs.withColumns(
            {name: F.col(name)["bag"] for name in ("one", "other")}
        )
        return bags.mapInArrow(self.hashing.links, "source bigint, target bigint")

    def traits(self, values: DataFrame) -> DataFrame:
        """Compute each item's prefilter features, dropping items that cannot meet the threshold.

        ``excess`` is the weight of the shingles unique to an item divided by the weight of its
        other shingles. A pair's similarity is at most 1 / (1 + the sum of both excesses). This bound
        prunes, exactly and in linear time, buckets of documents that only share a passage.
        """
        shingle_stats = (
            values.select("item", F.explode("value.bag").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.min("item").alias("item"),
                F.max("item").alias("last"),
                F.count("*").alias("n"),
            )
        )
        unique_counts = (
            shingle_stats.filter("item = last")
            .groupBy("item")
            .agg(F.sum("n").alias("own"))
        )
        unique_weight = F.coalesce("own", F.lit(0))
        weight = F.size("value.bag")
        excess = F.try_divide(unique_weight, weight - unique_weight)
        trait = F.struct(
            excess.alias("excess"),
            weight.alias("weight"),
            F.size(F.array_distinct("value.bag")).alias("shingles"),
            F.arrow_udf(_compute_parity_bitmaps, "array<bigint>")("value.bag").alias(
                "parities"
            ),
            "value.buckets",
        )
        candidates = values.join(
            disable_broadcast(unique_counts), "item", "left"
        ).filter(excess <= self._most_excess)
        return candidates.select("item", trait.alias("trait"))

    def plausible(self, left: Column, right: Column, bucket: Column) -> Column:
        """Check whether a pair can meet the threshold, passing it only in its first shared bucket.

        The Hamming distance between the parity bitmaps is a lower bound on the number of shingles
        that appear in only one of the two items.
        """
        bit_diffs = F.zip_with(
            left["parities"],
            right["parities"],
            lambda a, b: F.bit_count(a.bitwiseXOR(b)),
        )

        def can_meet_threshold(distance: Column) -> Column:
            size_diff = left["shingles"] - right["shingles"]
            left_only, right_only = (
                F.greatest((distance + diff) / 2, F.lit(0.0))
                for diff in (size_diff, -size_diff)
            )
            left_excess = F.try_divide(left_only, left["weight"] - left_only)
            return (
                left_excess + F.try_divide(right_only, right["weight"] - right_only)
                <= self._most_excess
            )

        return (
            (left["excess"] + right["excess"] <= self._most_excess)
            & (F.get(F.array_intersect(left["buckets"], right["buckets"]), 0) == bucket)
            & let_bind(array_sum(bit_diffs, lambda count: count), can_meet_threshold)
        )

    @property
    def _most_excess(self) -> float:
        return 1 / self.hashing.threshold - 1 + _FLOAT_TOLERANCE


def _compute_parity_bitmaps(bags: pa.Array) -> pa.Array:
    """Return a bitmap per bag marking the hash bins with an odd number of distinct shingles."""
    bitmaps = np.zeros((len(bags), _PARITY_BITS // 8), np.uint8)
    for bitmap, bag in zip(bitmaps, bags, strict=True):
        bins = np.unique(bag.values.to_numpy()) % _PARITY_BITS
        bitmap[:] = np.packbits(np.bincount(bins, minlength=_PARITY_BITS) & 1)
    return build_list_array(
        bitmaps.view(np.int64).ravel(), [_PARITY_BITS // 64] * len(bags)
    )
