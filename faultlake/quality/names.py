"""Detect likely spelling variants of the same equipment group name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.text import strip


def find_group_name_variants(equipment: DataFrame) -> DataFrame:
    """Find group names that differ only in case, surrounding whitespace or Unicode normalization.

    Every job compares names exactly, so each variant is averaged and ranked separately.
    ``usual_name`` is the variant with the most ``assets``; ties go to the name that sorts first.
    """
    variants = equipment.groupBy("group_name").agg(F.count("*").alias("assets"))
    variants = variants.withColumn(
        "folded", F.collate(strip(F.col("group_name")), "UNICODE_CI")
    )
    canonical_names = variants.groupBy("folded").agg(
        F.min_by("group_name", F.struct(-F.col("assets"), "group_name")).alias(
            "usual_name"
        ),
        F.count("*").alias("spellings"),
    )
    return variants.join(canonical_names.filter(F.col("spellings") > 1), "folded").drop(
        "folded"
    )
