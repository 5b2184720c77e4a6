"""Exact and fuzzy line deduplication using only DataFrame operations.

Identical lines are collapsed into one item. Each item gets a SimHash of its words (Charikar, 2002),
split into blocks. Two fingerprints with a small Hamming distance must match on some combination of
blocks (Manku et al., 2007), so each combination is a bucket key. This only finds the closest
duplicates, so each item also gets a MinHash signature of its n-grams (Broder, 1997), and each LSH
band is a bucket key too. Items that share a bucket are prefiltered by length and sketch, and linked
if their edit similarity meets the threshold. Each connected component keeps its first occurrence.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.statistics import array_sum, let_bind
from faultlake.llm.corpus import (
    DOCUMENT_KEY,
    disable_broadcast,
    salted_shuffle_join,
    select_keyed_texts,
    low_disk_usage,
    stored,
    join_document_results,
)
from faultlake.llm.linking import linked_groups, compute_bucket_sizes, join_pair_values
from faultlake.operators.sizing import get_shuffle_partitions, repartition_if_small
from faultlake.session import overridden, run_concurrently
from faultlake.storage.scratch import snapshot_with_cleanup, scratch_scope

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_PAIR_SIDES = ("one", "other")
_DIGEST_COLUMNS = ["high", "low"]
# Shorter words are mostly stop words, which would make all fingerprints similar.
_VOTING_BYTES = 4
# The vote counters for three bits are packed into lanes of one integer. A line with more words
# than a lane can count (about a million) gets one fingerprint per chunk of that size.
_LANES, _LANE_BITS = 3, 21
_SIMHASH_BITS = _LANES * _LANE_BITS
# Words are hashed to these characters so that Spark's levenshtein can count word-level edits.
_WORD_HASH_ALPHABET = "".join(map(chr, range(0x4E00, 0x4E00 + 2**12)))
# N-gram size in bytes, keyed by minimum line length. Short n-grams tolerate more edits, but long
# lines share too many of them by chance.
_GRAM_BYTES_BY_LENGTH = {0: 2, 25: 4, 60: 5, 150: 7}
# MinHashes are computed in parts, because one wide aggregate is slower than several narrow ones.
_PARTS, _PART_HASHES, _BAND_ROWS = 4, 24, 3
_BANDS_PER_PART = _PART_HASHES // _BAND_ROWS
# Updating an aggregate costs far more than hashing, so each row carries several n-grams.
_GRAMS_PER_ROW = 16
# Hash multiplication overflows by design. An expression keeps the ANSI mode it was built with.
_ALLOW_OVERFLOW_CONF = {"spark.sql.ansi.enabled": "false"}
# Hash lines and prefilter buckets in batches, so only one batch is duplicated on disk at a time.
_NUM_BATCHES = 2
# Bits of each MinHash kept in a sketch. A bit plane packs one bit position from two full parts.
_SKETCH_BITS = 4
_BIT_PLANE_COLUMNS = [
    [f"plane_{half}_{bit}" for bit in range(_SKETCH_BITS)]
    for half in range(_PARTS // 2)
]
# Unrelated lines that share a band match in about 10 sketch positions. Lines that share half of
# their n-grams match in about 36.
_MIN_SKETCH_MATCHES = 22
# One task prefilters a bucket up to this size. Larger ones go straight to pivot and tile matching.
_SMALL_BUCKET = 1024
# Lines are aligned at fixed intervals, wherever a short anchor from one also occurs in the other.
_PIECE, _ANCHOR, _LONGEST_PIECE = 32, 8, 128
# At this length and above, comparing character counts is faster than computing the edit distance.
_COUNT_FILTER_THRESHOLD = 1500


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching settings. Two lines match if they share a bucket and reach ``similarity``.

    Similarity is 1 minus the edit distance over the longer length. Lines share a bucket if their
    SimHashes match on ``key_blocks`` of ``blocks``, or their MinHashes match on any band. For
    n-gram Jaccard similarity J, some band matches with probability 1 - (1 - J ** 3) ** 32: 99% at
    0.5, but only 58% at 0.3, which character edits scattered across a long line can cause.
    """

    similarity: float = 0.8
    blocks: int = 6
    key_blocks: int = 3


def remove_fuzzy_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first occurrence in each cluster of matches.

    Adds ``removed_lines`` (zero-based numbers of the removed lines) and ``n_removed_lines`` (their
    count), replacing any columns of the same name. For comparison, lines are lowercased and runs of
    non-alphanumeric characters are collapsed to one space. Lines without a letter or digit are
    always kept.

    Every row is returned. Null and empty texts are unchanged, and long lines are not truncated.
    Null ids sort last, and rows with the same id and text count as one document, not as duplicates.
    """
    with low_disk_usage(docs.sparkSession):
        duplicates = snapshot_with_cleanup(
            docs.sparkSession, lambda: _find_duplicate_lines(docs, config)
        )
    return join_document_results(
        docs, duplicates, _line_removal_columns(F.col("doc.text"), F.col("gone"))
    )


def compute_simhashes(lines: DataFrame) -> DataFrame:
    """Compute each ``item``'s SimHash ``fingerprint`` from the words of its ``line``."""
    words = lines.select(
        "item", F.posexplode(F.split("line", " ")).alias("place", "word")
    )
    long_words = words.filter(F.octet_length("word") >= _VOTING_BYTES)
    lane_mask = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
    top_bit = _LANE_BITS - 1
    bit_counts = [
        F.expr(f"sum(shiftright(hash, {shift}) & {lane_mask}) AS tally_{shift}")
        for shift in range(_LANE_BITS)
    ]
    hashed = long_words.withColumn("hash", F.xxhash64("word"))
    chunk_id = F.shiftright("place", top_bit)
    counts = hashed.groupBy("item", chunk_id).agg(
        F.count("*").alias("voters"), *bit_counts
    )
    # The bias makes a lane carry into its top bit exactly when over half the words set that bit.
    biased = counts.withColumn(
        "bias", (2**top_bit - 1 - F.shiftright("voters", 1)) * lane_mask
    )
    majority_bits = (
        f"shiftright((ifnull(tally_{shift}, 0) + bias) & {lane_mask << top_bit}, {top_bit - shift})"
        for shift in range(_LANE_BITS)
    )
    return biased.select("item", F.expr(" | ".join(majority_bits)).alias("fingerprint"))


def buckets(config: LineMatchConfig) -> Column:
    """Return an array with one bucket key for each combination of ``fingerprint`` blocks."""
    block_masks = [
        sum(1 << bit for bit in range(first_bit, _SIMHASH_BITS, config.blocks))
        for first_bit in range(config.blocks)
    ]
    masks = map(sum, combinations(block_masks, config.key_blocks))
    return F.array(
        *(F.expr(f"xxhash64({mask}L, fingerprint & {mask}L)") for mask in masks)
    )


def _compute_minhashes(lines: DataFrame, similarity: float) -> DataFrame:
    """Compute each ``item``'s ``length``, LSH bands and sketch bits per ``gram`` and ``part``.

    A pair is compared at the longer line's n-gram size, so each line is also hashed at the sizes
    of any longer lines it could match.
    """
    length, gram_sizes = F.col("length"), []
    for min_length, end in pairwise([*_GRAM_BYTES_BY_LENGTH, 2**31]):
        in_range = (length >= int(min_length * similarity)) & (length < end)
        gram_sizes.append(F.when(in_range, _GRAM_BYTES_BY_LENGTH[min_length]))
    padded = F.concat(F.lit(" "), "line", F.lit(" ")).cast("binary")
    sized = lines.select(
        "item", F.length("line").alias("length"), padded.alias("bytes")
    )
    sized = sized.withColumn("gram", F.explode(F.array(*gram_sizes))).filter(
        "gram IS NOT NULL"
    )
    sized = sized.withColumn("last", F.expr("greatest(length(bytes) - gram + 1, 1)"))
    chunks = sized.withColumn(
        "start", F.expr(f"explode(sequence(1, last, {_GRAMS_PER_ROW}))")
    )
    # The last row is padded with the final n-gram, which does not affect any minimum.
    key_columns = ["item", "length", "gram"]
    offsets = range(_GRAMS_PER_ROW)
    grams = (
        f"substring(bytes, least(start + {i}, last), gram) AS gram_{i}" for i in offsets
    )
    # Extract the n-grams inside the generator so they are computed once, not once per part.
    explode_parts = f"posexplode(array_repeat(struct({', '.join(grams)}), {_PARTS})) AS (part, grams)"
    parts = chunks.selectExpr(*key_columns, explode_parts)
    # An odd multiplier keeps the sign bit flipped, so the signed products sort like unsigned ones.
    hashes = (
        f"hash(grams.gram_{i}, part) ^ int({-(2**31)}) AS hash_{i}" for i in offsets
    )
    hashed = parts.selectExpr(*key_columns, "part", *hashes)

    names = [f"least_{i}" for i in range(_PART_HASHES)]
    rng = random.Random(0)
    min_exprs = []
    for name in names:
        multiplier = rng.getrandbits(31) | 1
        permuted = ", ".join(f"hash_{i} * {multiplier}" for i in offsets)
        min_exprs.append(f"min(least({permuted})) + {2**31} AS {name}")
    with overridden(lines.sparkSession, _ALLOW_OVERFLOW_CONF):
        minhashes = hashed.groupBy(*key_columns, "part").agg(*map(F.expr, min_exprs))
    bands = (
        f"hash({', '.join(names[i * _BAND_ROWS : (i + 1) * _BAND_ROWS])}) AS band_{i}"
        for i in range(_BANDS_PER_PART)
    )
    sketch_exprs = []
    for bit in range(_SKETCH_BITS):
        bits = (
            f"shiftleft(shiftright({name}, {bit}) & 1, {i})"
            for i, name in enumerate(names)
        )
        sketch_exprs.append(f"int({' | '.join(bits)}) AS bits_{bit}")
    return minhashes.selectExpr(*key_columns, "part", *bands, *sketch_exprs)


def _band_bucket_keys() -> Column:
    """Return one bucket key per band of a part, extending its 32-bit hash with its sketch bits."""
    keys = []
    for band in range(_BANDS_PER_PART):
        mask = (2**_BAND_ROWS - 1) << band * _BAND_ROWS
        bits = ", ".join(f"bits_{bit} & {mask}" for bit in range(_SKETCH_BITS))
        keys.append(F.expr(f"xxhash64(gram, part, {band}, band_{band}, {bits})"))
    return F.array(*keys)


def _build_sketches(minhashes: DataFrame) -> DataFrame:
    """Build a sketch of ``length`` and bit planes for each ``item`` and ``gram``.

    ``own`` marks the n-gram size that corresponds to the item's own length.
    """
    planes = (
        f"bit_or(shiftleft(bigint(bits_{bit}), part % 2 * {_PART_HASHES}))"
        f" FILTER (WHERE part div 2 = {half}) AS {name}"
        for half, names in enumerate(_BIT_PLANE_COLUMNS)
        for bit, name in enumerate(names)
    )
    gram_sizes = (
        F.when(F.col("length") >= min_length, size)
        for min_length, size in _GRAM_BYTES_BY_LENGTH.items()
    )
    sketches = minhashes.groupBy("item", "length", "gram").agg(*map(F.expr, planes))
    return sketches.withColumn("own", F.col("gram") == F.greatest(*gram_sizes))


def _max_allowed_edits(one: Column, other: Column, similarity: float) -> Column:
    """Return the maximum edit distance allowed between lines of the two given lengths."""
    return (F.greatest(one, other) * (1 - similarity) + 1e-9).cast("int")


def _close(one: Callable, other: Callable, similarity: float) -> Column:
    """Check whether two lines pass the length and sketch prefilter.

    ``one`` and ``other`` look up a line's ``length`` and bit plane columns by name.
    """
    num_matches = F.lit(_PARTS * _PART_HASHES)
    lengths = (one("length"), other("length"))
    for names in _BIT_PLANE_COLUMNS:
        diff_bits = (one(name).bitwiseXOR(other(name)) for name in names)
        num_matches -= F.bit_count(
            reduce(lambda acc, bits: acc.bitwiseOR(bits), diff_bits)
        )
    has_similar_length = F.abs(lengths[0] - lengths[1]) <= _max_allowed_edits(
        *lengths, similarity
    )
    return has_similar_length & (num_matches >= _MIN_SKETCH_MATCHES)


def _side_column(side: str, name: str) -> Column:
    return F.col(f"{side}.{name}")


def _is_small_bucket() -> Column:
    return F.coalesce(F.col("size") <= _SMALL_BUCKET, F.lit(False))


def _find_shared_buckets(keyed: DataFrame, keys: Column) -> DataFrame:
    """Return ``bucket``, ``item`` and ``size`` for each of the ``keys`` shared with another item.

    Near-duplicates collide in most of their buckets but only need to be compared once. A small
    bucket is therefore keyed by a hash of its members, so identical buckets are prefiltered once.
    """
    members_hash = F.bit_xor(F.xxhash64("item")).over(Window.partitionBy("share"))
    bucket_id = F.when(_is_small_bucket(), members_hash).otherwise(F.col("bucket"))
    return compute_bucket_sizes(keyed, F.explode(keys)).select(
        bucket_id.alias("bucket"), "item", "size"
    )


def _prefilter_small_buckets(
    members: DataFrame, sketches: DataFrame, similarity: float
) -> DataFrame:
    """Per small bucket and n-gram size, collect the ``items`` in any pair passing the prefilter.

    Most members of a bucket only share a few common n-grams and cannot match any other member.
    """
    # Deduplicate within the shuffle that the join needs anyway.
    distinct_members = members.select("bucket", "item").repartition("item").distinct()
    sketched = distinct_members.join(disable_broadcast(sketches), "item")
    # Use the join's column order so both self-join sides get the same plan and reuse one shuffle.
    sketched = sketched.select("bucket", *sketches.columns)
    passes_prefilter = _close(
        *(partial(_side_column, side) for side in _PAIR_SIDES), similarity
    )
    join_condition = F.expr(
        "one.bucket = other.bucket AND one.gram = other.gram AND one.item != other.item"
        " AND (one.own OR other.own)"
    )
    one, other = map(sketched.alias, _PAIR_SIDES)
    candidates = one.join(
        disable_broadcast(other), join_condition & passes_prefilter, "left_semi"
    ).groupBy("bucket", "gram")
    return candidates.agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        "items"
    )


def _build_buckets_and_sketches(
    lines: DataFrame, items: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of shared buckets and the sketches, discarding intermediate hashes."""

    def hash_batch(batch_id: int) -> DataFrame:
        in_batch = F.col("item") % _NUM_BATCHES == batch_id
        # Partition by item so the aggregation is local and the n-grams are never shuffled.
        partitioned = lines.filter(in_batch).repartition(
            get_shuffle_partitions(lines), "item"
        )
        distinct_lines = partitioned.join(
            disable_broadcast(items.filter(in_batch)), "item", "left_semi"
        )
        return stored(_compute_minhashes(distinct_lines, config.similarity))

    # Materialize one bucket set at a time, so that only its shuffle files are on disk.
    with scratch_scope(lines.sparkSession) as keep:
        simhashes = stored(
            compute_simhashes(lines).join(disable_broadcast(items), "item", "left_semi")
        )
        bucket_sets = [keep(_find_shared_buckets(simhashes, buckets(config)))]
        minhashes = reduce(DataFrame.union, map(hash_batch, range(_NUM_BATCHES)))
        parts = (minhashes.filter(F.col("part") == i) for i in range(_PARTS))
        keys = _band_bucket_keys()
        # Only the sampling for hot buckets runs concurrently.
        plan_builders = (partial(_find_shared_buckets, part, keys) for part in parts)
        bucket_sets.extend(
            map(keep, run_concurrently(lines.sparkSession, *plan_builders))
        )
        return reduce(DataFrame.union, bucket_sets), keep(_build_sketches(minhashes))


def _find_candidates(
    lines: DataFrame, items: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate (``bucket``, ``item``) rows and each candidate's sketch ``value``."""
    is_small = _is_small_bucket()
    with scratch_scope(lines.sparkSession) as keep:
        shared_buckets, sketches = _build_buckets_and_sketches(lines, items, config)
        batches = (
            shared_buckets.filter(is_small & (F.pmod("bucket", _NUM_BATCHES) == i))
            for i in range(_NUM_BATCHES)
        )
        item_lists = (
            _prefilter_small_buckets(batch, sketches, config.similarity)
            for batch in batches
        )
        # With chance collisions filtered out, more buckets are identical and can be deduplicated.
        candidates = reduce(DataFrame.union, map(stored, item_lists)).distinct()
        large_buckets = shared_buckets.filter(~is_small).select("bucket", "item")
        small_buckets = candidates.withColumn("bucket", F.xxhash64("items"))
        members = keep(
            large_buckets.union(small_buckets.select("bucket", F.explode("items")))
        )

        planes = F.struct(*(name for names in _BIT_PLANE_COLUMNS for name in names))
        by_gram = F.map_from_entries(F.collect_list(F.struct("gram", planes))).alias(
            "sketches"
        )
        signature = F.struct("length", F.min("gram").alias("gram"), by_gram).alias(
            "value"
        )
        member_sketches = sketches.join(
            disable_broadcast(members.select("item")), "item", "left_semi"
        )
        return members, keep(
            member_sketches.groupBy("item", "length").agg(signature).drop("length")
        )


def _cluster_lines(
    lines: DataFrame, items: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``items`` that match another item, with their cluster id in ``group``."""
    members, signatures = _find_candidates(lines, items, config)
    texts = stored(lines.join(disable_broadcast(signatures), "item", "left_semi"))
    return linked_groups(members, signatures, _EditSimilarity(config.similarity, texts))


def _find_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return, per document, the numbers of the lines that are not the first in their cluster."""
    occurrences = stored(_extract_line_occurrences(docs))
    items = stored(
        occurrences.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("row").alias("item"), F.count("*").alias("copies")
        )
    )
    lines = occurrences.select(F.col("row").alias("item"), "line")
    clusters = snapshot_with_cleanup(
        docs.sparkSession, lambda: _cluster_lines(lines, items, config)
    )

    clustered = items.join(disable_broadcast(clusters), "item", "left").filter(
        "copies > 1 OR `group` IS NOT NULL"
    )
    clustered = clustered.select(
        *_DIGEST_COLUMNS, F.coalesce("group", "item").alias("group")
    )
    repeated = salted_shuffle_join(
        occurrences.drop("line", "row"), clustered, _DIGEST_COLUMNS
    )
    repeated = stored(repeated.drop(*_DIGEST_COLUMNS))
    position = F.struct(*DOCUMENT_KEY, "number")
    first_positions = repeated.groupBy("group").agg(F.min(position).alias("first"))
    duplicates = salted_shuffle_join(repeated, first_positions, ["group"]).filter(
        position > F.col("first")
    )
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("gone")
    )


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return position, normalized text, digest and row id for each line with a letter or digit."""
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = select_keyed_texts(repartition_if_small(docs)).select(
        *DOCUMENT_KEY, exploded
    )
    # Literal replacements fully normalize most lines, at a fraction of the cost of regexp_replace.
    cleaned = F.concat(F.lower("line"), F.lit(" "))
    for separator in (". ", ", "):
        cleaned = F.replace(cleaned, F.lit(separator), F.lit(" "))
    line = F.col("line")
    is_normalized = line.rlike(rf"\A[a-z {_WORD_CHARACTERS}]*+\z") & ~line.contains(
        "  "
    )
    regex_normalized = F.trim(F.regexp_replace(line, f"[^{_WORD_CHARACTERS}]+", " "))
    lines = lines.withColumn("line", F.trim(cleaned)).withColumns(
        {
            "line": F.when(is_normalized, line).otherwise(regex_normalized),
            "row": F.monotonically_increasing_id(),
        }
    )
    digest = {name: F.xxhash64(F.lit(name), "line") for name in _DIGEST_COLUMNS}
    return lines.filter("line != ''").withColumns(digest)


def _line_removal_columns(text: Column, removed_lines: Column) -> dict[str, Column]:
    def join_remaining(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    return {
        "text": F.when(removed_lines.isNull(), text).otherwise(
            let_bind(F.split(text, "\n"), join_remaining)
        ),
        "n_removed_lines": F.size(F.coalesce(removed_lines, F.array())).cast("bigint"),
        "removed_lines": F.coalesce(removed_lines, F.array()),
    }


def _strip_common_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix from two word arrays and reverse both. The arrays must differ."""
    first_difference = F.array_position(
        F.zip_with(*_PAIR_SIDES, F.equal_null), False
    ).cast("int")
    suffixes = {
        side: F.reverse(F.slice(side, F.col("start"), F.size(side)))
        for side in _PAIR_SIDES
    }
    return pairs.withColumn("start", first_difference).withColumns(suffixes)


def _hash_words_to_chars(words: Column) -> Column:
    """Encode a word array as a string by hashing each word to one character."""
    alphabet = F.split(F.lit(_WORD_HASH_ALPHABET), "")
    chars = F.transform(
        words, lambda word: alphabet[F.pmod(F.hash(word), len(_WORD_HASH_ALPHABET))]
    )
    return F.array_join(chars, "")


def _within(one: Column, other: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", one, other, max_edits) >= 0


def _edit_distance_upper_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance, usually close to the exact value.

    Both texts are split at matching anchors, and the edit distances of the segments are summed.
    """

    def make_state(one_pos: Column, other_pos: Column, edits: Column) -> Column:
        return F.struct(
            one_pos.alias("ours"), other_pos.alias("theirs"), edits.alias("edits")
        )

    def add_segment_edits(state: Column, *lengths: Column) -> Column:
        segments = one.substr(state["ours"], lengths[0]), other.substr(
            state["theirs"], lengths[1]
        )
        distance = let_bind(
            F.array(*segments),
            lambda pair: F.when(pair[0] == pair[1], 0).otherwise(
                F.levenshtein(pair[0], pair[1])
            ),
        )
        max_length = F.greatest(*lengths)
        return state["edits"] + F.when(
            max_length > _LONGEST_PIECE, max_length
        ).otherwise(distance)

    def advance(state: Column, split_point: Column) -> Column:
        one_length = split_point - state["ours"]
        # The search window grows with the distance from the last anchor, as does the possible drift.
        window_offset = F.shiftright(one_length, 2)
        search_window = other.substr(
            state["theirs"] + window_offset, 2 * one_length + _ANCHOR
        )

        def split_at_anchor(anchor_pos: Column) -> Column:
            other_length = window_offset + anchor_pos - 1
            next_state = make_state(
                split_point,
                state["theirs"] + other_length,
                add_segment_edits(state, one_length, other_length),
            )
            return F.when(anchor_pos > 0, next_state).otherwise(state)

        def find_anchor(texts: Column) -> Column:
            expected_pos = one_length - window_offset + 1
            is_aligned = texts[1].substr(expected_pos, F.lit(_ANCHOR)) == texts[0]
            return F.when(is_aligned, expected_pos).otherwise(
                F.position(texts[0], texts[1])
            )

        return let_bind(
            let_bind(
                F.array(one.substr(split_point, F.lit(_ANCHOR)), search_window),
                find_anchor,
            ),
            split_at_anchor,
        )

    def finish(state: Column) -> Column:
        tail_lengths = (
            F.length(one) + 1 - state["ours"],
            F.length(other) + 1 - state["theirs"],
        )
        return add_segment_edits(state, *tail_lengths)

    split_points = F.sequence(
        F.lit(1), F.greatest(F.length(one) - _ANCHOR, F.lit(1)), F.lit(_PIECE)
    )
    return F.aggregate(
        split_points, make_state(F.lit(1), F.lit(1), F.lit(0)), advance, finish
    )


def _edit_distance_lower_bound(one: Column, other: Column) -> Column:
    """Return a lower bound on the edit distance, counting one edit per excess character."""

    def count_excess(char: Column) -> Column:
        one_count, other_count = (
            F.length(text) - F.length(F.replace(text, char)) for text in (one, other)
        )
        return F.greatest(one_count - other_count, F.lit(0))

    min_insertions = F.greatest(F.length(other) - F.length(one), F.lit(0))
    return array_sum(F.array_distinct(F.split(one, "")), count_excess) + min_insertions


@dataclass(frozen=True)
class _EditSimilarity:
    """Edit distance matcher that prefilters by length and sketch before joining ``texts``."""

    similarity: float
    texts: DataFrame

    def alike(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(self._close(*map(F.col, _PAIR_SIDES))).select(
            "source", "target"
        )
        return self._within_edits(join_pair_values(stored(candidates), self.texts))

    def _within_edits(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs within the allowed edit distance.

        Edit distance takes quadratic time, so common leading and trailing words are stripped first.
        """
        tokenized = pairs.withColumns(
            {
                "bound": _max_allowed_edits(
                    *map(F.length, _PAIR_SIDES), self.similarity
                ),
                **{side: F.split(side, " ") for side in _PAIR_SIDES},
            }
        )
        trimmed = _strip_common_prefix_and_reverse(
            _strip_common_prefix_and_reverse(tokenized)
        )
        # A filter would inline and recompute every step above; a generator reuses their results.
        matched_target = F.explode(F.when(self._within_bound, F.array("target")))
        return trimmed.select("source", matched_target.alias("target"))

    @cached_property
    def _within_bound(self) -> Column:
        """Whether word arrays ``one`` and ``other`` differ by at most ``bound`` character edits."""
        one = F.col("one")
        other = F.col("other")
        bound = F.col("bound")
        # A word edit costs at most the longest word plus a space. This resolves most long lines.
        max_word_cost = F.array_max(F.transform(F.concat(one, other), F.length)) + 1
        within_word_bound = _within(
            _hash_words_to_chars(one),
            _hash_words_to_chars(other),
            (bound / max_word_cost).cast("int"),
        )
        texts = F.array(
            *(F.array_join(F.array_append(side, ""), " ") for side in _PAIR_SIDES)
        )

        def is_within_char_bound(text_pair: Column) -> Column:
            pair = (text_pair[0], text_pair[1])
            length = F.length(text_pair[0])
            definite_match = (length > _LONGEST_PIECE) & (
                _edit_distance_upper_bound(*pair) <= bound
            )
            possible_match = (length < _COUNT_FILTER_THRESHOLD) | (
                _edit_distance_lower_bound(*pair) <= bound
            )
            return definite_match | (possible_match & _within(*pair, bound))

        return within_word_bound | let_bind(texts, is_within_char_bound)

    def traits(self, values: DataFrame) -> DataFrame:
        return values.toDF("item", "trait")

    def plausible(self, one: Column, other: Column, bucket: Column) -> Column:
        return self._close(one, other)

    def _close(self, one: Column, other: Column) -> Column:
        gram_size = F.greatest(one["gram"], other["gram"])

        def get_field(signature: Column, name: str) -> Column:
            return (
                signature[name]
                if name == "length"
                else signature["sketches"][gram_size][name]
            )

        return _close(
            partial(get_field, one), partial(get_field, other), self.similarity
        )
