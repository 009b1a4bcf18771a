"""An exact edit-distance join that avoids an all-pairs comparison.

If a name is split into ``k + 1`` segments, ``k`` edits leave at least one intact and shift it by at most
``k`` positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Joining on segments therefore finds every
pair within ``k`` edits, and the distance is computed only for candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.operators.keyed import join_null_safe, first_per_key, shuffle_partitions
from lanebook.scratch import materialize

# Segments shared by more reference names than this are salted across multiple tasks.
NAMES_PER_TASK = 256

# Generating single-edit patterns is quadratic in name length, so longer names use only the segment join.
_MAX_PATTERN_NAME_LENGTH = 1000


def nearest_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    scope_col: str,
    name_col: str,
    max_edits: int,
) -> DataFrame:
    """Return each query name's ``similar_name`` with the smallest ``distance``, if any, breaking ties by name.

    Large scopes tend to contain many near-duplicates, such as numbered variants. In those scopes, matches within
    one edit are found first without enumerating all pairs, and only unmatched names go through the segment join.
    """
    large_scopes_df = materialize(
        reference_df.groupBy(scope_col).count().filter(F.col("count") > NAMES_PER_TASK)
    )
    if max_edits < 1 or large_scopes_df.isEmpty():
        matches_df = similar_names(
            query_df, reference_df, scope_col, name_col, max_edits
        )
    else:
        filtered_dfs = [
            df.join(large_scopes_df, scope_col, "left_semi")
            for df in (query_df, reference_df)
        ]
        one_edit_df = materialize(
            _match_within_one_edit(*filtered_dfs, scope_col, name_col)
        )
        unmatched_df = query_df.join(one_edit_df, [scope_col, name_col], "left_anti")
        matches_df = one_edit_df.unionByName(
            similar_names(unmatched_df, reference_df, scope_col, name_col, max_edits)
        )
    return first_per_key(
        matches_df, [scope_col, name_col], ["distance", "similar_name"]
    )


def _match_within_one_edit(
    query_df: DataFrame, reference_df: DataFrame, scope_col: str, name_col: str
) -> DataFrame:
    """Return the minimum reference name per query pattern; these include the nearest match within one edit.

    A pattern is either a full name or the prefix and suffix around a gap of zero or one character.
    Two names share a pattern if and only if they are at most one edit apart.
    """

    def generate_patterns(names_df: DataFrame, max_length: int) -> DataFrame:
        text, split_pos = F.col("lowered"), F.col("cut")
        eligible_df = names_df.select(
            scope_col, name_col, F.lower(name_col).alias("lowered")
        ).filter(F.length(text) <= max_length)
        gap_hashes = [
            F.xxhash64(
                split_pos, F.left(text, split_pos), F.substr(text, split_pos + gap + 1)
            )
            for gap in (0, 1)
        ]
        splits_df = eligible_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(-1), F.length(text)))
        )
        pattern_hashes = F.when(split_pos < 0, F.array(F.xxhash64(text))).otherwise(
            F.array(*gap_hashes)
        )
        return splits_df.withColumn("pattern", F.explode(pattern_hashes))

    index_df = (
        generate_patterns(reference_df, _MAX_PATTERN_NAME_LENGTH + 1)
        .groupBy(scope_col, "pattern")
        .agg(F.min(name_col).alias("similar_name"))
    )
    candidates_df = join_null_safe(
        generate_patterns(query_df, _MAX_PATTERN_NAME_LENGTH),
        index_df,
        [scope_col, "pattern"],
        "inner",
    )
    distance = F.levenshtein(F.lower(name_col), F.lower("similar_name"), 1).alias(
        "distance"
    )
    return candidates_df.select(scope_col, name_col, "similar_name", distance).filter(
        F.col("distance") >= 0
    )


def similar_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    scope_col: str,
    name_col: str,
    max_edits: int,
) -> DataFrame:
    """Match each query name to every ``similar_name`` in the same scope within ``max_edits`` edits.

    ``distance`` is the case-insensitive Levenshtein distance in code points. The result may contain
    duplicate pairs; aggregate it per name, which is cheaper than deduplicating it.
    """
    join_keys = [scope_col, "length", "segment_no", "segment"]
    index_df = reference_df.select(
        scope_col,
        F.col(name_col).alias("similar_name"),
        F.lower(name_col).alias("known"),
        F.length(F.lower(name_col)).alias("length"),
        F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("segment_no"),
    ).withColumn("segment", _segment("known", F.col("segment_no"), F.lit(0), max_edits))
    probes_df = (
        query_df.select(
            scope_col,
            name_col,
            F.lower(name_col).alias("wanted"),
            F.inline(_alignments(max_edits)),
        )
        .withColumn("length", F.length("wanted") - F.col("growth"))
        .withColumn(
            "segment",
            _segment("wanted", F.col("segment_no"), F.col("shift"), max_edits),
        )
    )

    skewed_keys_df = (
        index_df.groupBy(*join_keys).count().filter(F.col("count") > NAMES_PER_TASK)
    )
    num_salts = F.coalesce(F.ceil(F.col("count") / NAMES_PER_TASK), F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            join_null_safe(df, skewed_keys_df, join_keys)
            .withColumn("task", salt)
            .drop("count")
        )
        return salted_df.repartition(shuffle_partitions(df), *join_keys, "task")

    index_with_prefix_df = index_df.withColumn(
        "opening", _segment("known", F.lit(0), F.lit(0), max_edits)
    )
    candidates_df = salt_and_repartition(
        probes_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).join(
        salt_and_repartition(
            index_with_prefix_df, F.pmod(F.xxhash64("similar_name"), num_salts)
        ),
        [*join_keys, "task"],
    )
    # Pairs that share the first segment already match on it, so skip recomputing the distance for later segments.
    is_duplicate = (F.col("segment_no") > 0) & F.col("wanted").startswith(
        F.col("opening")
    )
    distance = F.when(~is_duplicate, F.levenshtein("wanted", "known", max_edits))
    return candidates_df.select(
        scope_col, name_col, "similar_name", distance.alias("distance")
    ).filter(F.col("distance") >= 0)


def _segment(
    text_col: str, segment_no: Column, shift: Column, max_edits: int
) -> Column:
    """Extract a segment from ``text_col`` using the boundaries for a name of ``length``, offset by ``shift``."""
    start, end = (
        F.floor((segment_no + offset) * F.col("length") / (max_edits + 1)).cast("int")
        for offset in (0, 1)
    )
    return F.substring(text_col, start + shift + 1, end - start)


def _alignments(max_edits: int) -> Column:
    """Enumerate the possible positions of an intact segment for each length difference.

    At least one intact segment is preceded by no more edits than segments, and the same holds after it.
    """
    alignment_exprs = [
        f"named_struct('growth', {length_diff}, 'segment_no', {segment_no}, 'shift', {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_no in range(max_edits + 1)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_edits - segment_no
    ]
    return F.expr(f"array({', '.join(alignment_exprs)})")
