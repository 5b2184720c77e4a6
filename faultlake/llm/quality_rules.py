"""Quality rule ledger: each text is scanned once, and policies are applied as bitmasks.

The ledger stores each document's text metrics and one failure bit per rule. Changing a policy or
measuring a rule's impact then reads a few bytes per document instead of rescanning the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.llm.corpus import stored, text_or_empty
from faultlake.llm.text_measures import MEASURES, compute_text_measures

# Failure condition of each rule, as a SQL predicate over the metrics. A rule's position is its bit
# index, so only append new rules; this keeps existing ledgers valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 1 AND 10 * n_symbols > n_words",
    "echoed_words": "3 * n_echo_words > n_words",
    "shouting": "100 * n_capital_words > 60 * n_words",
    "few_letters": "2 * n_letter_words < n_words",
    "control_characters": "100 * n_controls > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_closed_lines < 12 * n_lines",
}


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents failing any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def accepts(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        minor_failures = F.bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


_UNUSABLE_MASK = rule_mask("too_few_words", "repeated_phrases")
_JUNK_MASK = rule_mask(
    "many_symbols", "echoed_words", "shouting", "few_letters", "control_characters"
)
# Good-quality text occasionally fails one or two of these rules.
_SUSPECT_MASK = rule_mask(
    "repeated_lines",
    "odd_word_length",
    "one_word_dominates",
    "many_digits",
    "mostly_bullets",
    "many_ellipses",
    "unfinished_lines",
)

BASE_POLICY = QualityPolicy("base-1", _UNUSABLE_MASK)
STANDARD_POLICY = QualityPolicy(
    "standard-1", _UNUSABLE_MASK | _JUNK_MASK, _SUSPECT_MASK, tolerated=2
)
STRICT_POLICY = QualityPolicy("strict-1", _UNUSABLE_MASK | _JUNK_MASK | _SUSPECT_MASK)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize and return ``doc_id``, the text metrics and ``failure_bits`` for every row.

    The ledger is written to the new directory ``path``, or to the shared scratch directory by
    default. Each row is evaluated independently and in full, regardless of its id or length. Null
    text is treated as empty and fails ``too_few_words``. Other columns are not read, and empty
    input produces an empty ledger.
    """
    ledger = _evaluate_rules(docs, F.col("doc_id"))
    if path is None:
        return stored(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the ``failed_rules`` to the ledger."""
    failure_bits = F.col("failure_bits")
    failed_rules = F.filter(
        F.lit(list(RULES)), lambda _, bit: F.getbit(failure_bits, bit) == 1
    )
    return ledger.withColumns(
        {
            "kept": policy.accepts(failure_bits),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_join(failed_rules, ","),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns. Does not shuffle."""
    evaluated = _evaluate_rules(docs, F.struct("*").alias("doc"))
    return evaluated.filter(policy.accepts(F.col("failure_bits"))).select("doc.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count each rule's failing documents, and the documents and words regained by disabling it.

    ``always_with`` and ``ever_with`` are bitmasks of the rules failed by all and by any of those
    failing documents, respectively. An empty ledger produces no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    bits = F.col("failure_bits")
    mask = F.expr("shiftleft(1L, bit)")
    fails_rule = bits.bitwiseAND(mask) != 0
    is_regained = (
        fails_rule & ~policy.accepts(bits) & policy.accepts(bits.bitwiseXOR(mask))
    )
    return (
        pattern_counts.select(
            "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
        )
        .groupBy("bit", "rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(F.when(is_regained, F.col("docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, bits)).alias("ever_with"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = docs.select(
        passthrough_col, compute_text_measures(text_or_empty()).alias("measures")
    )
    bits_sql = " | ".join(
        f"if({predicate}, {rule_mask(name)}L, 0L)" for name, predicate in RULES.items()
    )
    columns = [F.col("measures")[name].alias(name) for name in MEASURES]
    return metrics.select(metrics.columns[0], *columns).withColumn(
        "failure_bits", F.expr(bits_sql)
    )
