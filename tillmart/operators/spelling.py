"""Fuzzy matching of strings at edit distance 1, using an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    overlay,
    sequence,
    struct,
    when,
)


def find_one_edit_matches(
    unmatched_df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Pair each unmatched string with the reference strings one insertion, deletion or substitution away.

    Both inputs must have distinct, non-empty strings in ``column``, with none in common. The matching string is
    returned as ``neighbour``, along with the other columns of ``reference_df``.

    Uses the symmetric delete algorithm: each string is expanded to itself and all its single-character deletions.
    Matches share one of these variants, and the alphabet size bounds how many strings can share a variant.
    """
    probes = _generate_deletion_variants(unmatched_df, column, "_own")
    index = _generate_deletion_variants(
        reference_df.withColumnRenamed(column, "neighbour"), "neighbour", "_other"
    )
    probe_edit = col("_own")
    index_edit = col("_other")
    is_substitution = probe_edit["position"] == index_edit["position"]
    is_insertion = (probe_edit["position"] == 0) & index_edit["ends_run"]
    is_deletion = (index_edit["position"] == 0) & probe_edit["ends_run"]
    # Force a sort-merge join: the planner's size estimates ignore the explode, so neither side is safe to broadcast.
    candidate_pairs = probes.hint("merge").join(index, "_variant")
    return candidate_pairs.filter(is_substitution | is_insertion | is_deletion).drop(
        "_variant", "_own", "_other"
    )


def _generate_deletion_variants(
    df: DataFrame, column: str, edit_column: str
) -> DataFrame:
    """Explode each string into itself (position 0) and its single-character deletions.

    Deleting any character in a run of repeats gives the same variant, so ``ends_run`` flags the last to count it once.
    """
    text = col(column)
    position = col("position")
    one = lit(1)
    variant = when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))
    ends_run = text.substr(position, one) != text.substr(position + 1, one)
    return df.withColumn("position", explode(sequence(lit(0), length(text)))).select(
        *df.columns,
        variant.alias("_variant"),
        struct(position, ends_run.alias("ends_run")).alias(edit_column),
    )
