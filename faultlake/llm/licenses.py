"""License notice detection with an ordered rule table, using only DataFrame operations.

A single pass over each text finds its keywords, and a rule's pattern is only evaluated if all of
the rule's keywords are present. Rows are processed independently, so matching needs no shuffle.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.statistics import let_bind
from faultlake.llm.corpus import text_or_empty
from faultlake.operators.sizing import repartition_if_small

# Matches runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[^a-zA-Z0-9\P{ASCII}]+"
_RULES_TYPE = (
    "array<struct<rank: int, label: string, keywords: array<string>, pattern: string,"
    " confidence: double, base: boolean>>"
)


@dataclass(frozen=True)
class LicenseRule:
    """A regex ``pattern`` over lowercase words, evaluated only if all ``keywords`` are present.

    A ``base`` rule's label is reported even if its detection is suppressed by another.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


# Generic names of the four most common license families.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def load_standard_rules() -> list[LicenseRule]:
    """Load rules from ``license_rules.txt`` and the base phrases, by descending confidence."""
    rules, confidence = [], 0.0
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if section_header := re.match(r"\[([\d.]+)]", line):
            confidence = float(section_header[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(" ; ")
            pattern = pattern.replace("<v>", "(v ?|version )?")
            pattern = re.sub(r"\blicense\b", "licen[cs]e", pattern)
            rules.append(
                LicenseRule(label, tuple(keywords.split()), pattern, confidence)
            )
    for phrase, label in BASE_PHRASES.items():
        rules.append(LicenseRule(label, tuple(phrase.split()), phrase, 0.7, base=True))
    return sorted(rules, key=lambda rule: -rule.confidence)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive.
    A detection holds the zero-based indexes of its ``first`` and ``last`` word and its rule's
    ``rank``, ``label``, ``confidence`` and ``base``. It is ``suppressed`` if a longer detection
    contains it, or if it overlaps one from an earlier rule without containing it. ``labels`` holds
    the sorted labels of unsuppressed and base detections, and ``score`` their highest confidence.

    Each row is scanned independently and in full, regardless of its id or length. Null and empty
    texts have no words, no labels and a score of 0. Other columns are not read.
    """
    rules = load_standard_rules() if rules is None else rules
    cleaned_text = F.trim(F.regexp_replace(text_or_empty(), _SEPARATOR_PATTERN, " "))
    normalized = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _ascii_safe_lower(cleaned_text).alias("plain")
    )
    tokenized = normalized.withColumn("words", F.split("plain", " "))
    with_keywords = tokenized.select(
        "doc_id",
        "plain",
        F.when(F.col("plain") != "", F.size("words"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_words"),
        _find_keywords(F.col("words"), rules).alias("keywords"),
    )
    matches = F.transform(
        _select_candidate_rules(F.col("keywords"), rules), _find_detections
    )
    detected = with_keywords.select(
        "doc_id", "n_words", F.sort_array(F.flatten(matches)).alias("found")
    )
    resolved = detected.withColumn(
        "reach", _max_overlap_distance(F.col("found"))
    ).select(
        "doc_id",
        "n_words",
        F.transform("found", _with_suppressed_flag).alias("detections"),
    )
    reported = F.filter("detections", lambda one: one["base"] | ~one["suppressed"])
    return resolved.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(reported["label"])),
            "score": F.coalesce(F.array_max(reported["confidence"]), F.lit(0.0)),
        }
    )


def _ascii_safe_lower(text: Column) -> Column:
    """Lowercase text without turning non-ASCII words into ASCII, as the Kelvin sign would."""
    return F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )


def _find_keywords(words: Column, rules: Sequence[LicenseRule]) -> Column:
    keywords = sorted(
        {keyword for rule in rules for keyword in rule.keywords} | {"licence"}
    )
    matched = F.array_intersect(words, _typed_lit(keywords, "array<string>"))
    return F.transform(
        matched, lambda word: F.when(word == "licence", "license").otherwise(word)
    )


def _select_candidate_rules(keywords: Column, rules: Sequence[LicenseRule]) -> Column:
    rule_table = _typed_lit(
        [{"rank": rank, **asdict(rule)} for rank, rule in enumerate(rules)], _RULES_TYPE
    )
    candidates = F.filter(
        rule_table,
        lambda rule: F.forall(
            rule["keywords"], lambda keyword: F.array_contains(keywords, keyword)
        ),
    )
    # Most texts have no keywords. Referencing the column twice also stops Spark from inlining the
    # keyword search into the loop over the rules.
    return F.when(F.size(keywords) > 0, candidates).otherwise(F.array())


def _find_detections(rule: Column) -> Column:
    """Find the word spans a rule matches. Normalized text has no brackets, so they mark matches."""
    whole_word_pattern = F.concat(F.lit(" ("), rule["pattern"], F.lit(")(?![^ ])"))
    marked = F.regexp_replace(
        F.concat(F.lit(" "), F.col("plain")), whole_word_pattern, F.lit(" [$1]")
    )

    def extract_spans(words: Column) -> Column:
        starts = F.transform(
            words, lambda word, at: F.when(word.startswith("["), at - 1)
        )
        ends = F.transform(words, lambda word, at: F.when(word.endswith("]"), at - 1))
        rule_fields = [
            rule[name].alias(name) for name in ("rank", "label", "confidence", "base")
        ]
        return F.zip_with(
            F.array_compact(starts),
            F.array_compact(ends),
            lambda first, last: F.struct(
                first.alias("first"), last.alias("last"), *rule_fields
            ),
        )

    return let_bind(F.split(marked, " "), extract_spans)


def _max_overlap_distance(detections: Column) -> Column:
    """Return an upper bound on the index distance between overlapping sorted detections.

    A rule matches at most once per word, so even a text full of notices takes linear time.
    """
    max_length = F.array_max(
        F.transform(detections, lambda one: one["last"] - one["first"] + 1)
    )
    return max_length * F.size(F.array_distinct(detections["rank"]))


def _with_suppressed_flag(one: Column, at: Column) -> Column:
    def strictly_contains(outer: Column, inner: Column) -> Column:
        is_longer = outer["last"] - outer["first"] > inner["last"] - inner["first"]
        return (
            is_longer
            & (outer["first"] <= inner["first"])
            & (inner["last"] <= outer["last"])
        )

    def is_suppressed_by(other: Column) -> Column:
        overlaps = (other["first"] <= one["last"]) & (one["first"] <= other["last"])
        has_priority = (other["rank"] < one["rank"]) & ~strictly_contains(one, other)
        return overlaps & (has_priority | strictly_contains(other, one))

    max_distance = F.col("reach")
    neighbors = F.slice(
        "found", F.greatest(at - max_distance, F.lit(0)) + 1, 2 * max_distance + 1
    )
    return one.withField("suppressed", F.exists(neighbors, is_suppressed_by))


def _typed_lit(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
