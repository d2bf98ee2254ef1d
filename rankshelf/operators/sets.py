"""Equality, overlap and similarity joins for sets stored as distinct ``(owner, member)`` rows.

Large sets are never collected into a single value, so these operators tolerate skew on both sides: one owner may hold
much of the table, and one member may appear in nearly every set. Overlap counts are exact in either case.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.joins import skew_join, repartition_for_fanout, tiled_join
from rankshelf.operators.ranking import top_k
from rankshelf.sources.scratch import materialize, save

# A member is *frequent* (or common) if the number of sets containing it exceeds a limit; its owners are never paired
# individually. The limit is the highest of these values for which the members above the lowest limit generate at most
# PAIRS_PER_ROW pairs per input row.
COMMON_LIMITS = (64, 256, 1024)
PAIRS_PER_ROW = 32

TILE_ROWS = 1024

# Sets up to this size are matched by subset enumeration when they have fewer subsets than estimated join matches.
LARGEST_BY_SUBSETS = 20


def compute_set_fingerprints(members: DataFrame) -> DataFrame:
    """Return ``(owner, size, fingerprint)``. A fingerprint is the set size plus a 128-bit hash, combined map-side."""
    agg_exprs = named_exprs(
        size="count(*)",
        high="bit_xor(xxhash64('high', member))",
        low="bit_xor(xxhash64('low', member))",
    )
    return (
        members.groupBy("owner")
        .agg(*agg_exprs)
        .selectExpr("owner", "size", "struct(size, high, low) AS fingerprint")
    )


def group_equal_sets(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Return ``(owner, size, first_owner, n_owners)``: each set with the minimum owner and count of its equal sets."""
    fingerprints = compute_set_fingerprints(members).where(col("size") >= min_size)
    groups = fingerprints.groupBy("fingerprint").agg(
        *named_exprs(first_owner="min(owner)", n_owners="count(*)")
    )
    return skew_join(fingerprints, groups, "fingerprint").drop("fingerprint")


def with_set_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``size`` and ``other_size`` to ``(owner, other)`` pairs, using 0 for owners missing from ``sizes``."""
    with_sizes = skew_join(pairs, sizes.select("owner", "size"), "owner", "left")
    with_sizes = skew_join(
        with_sizes,
        sizes.selectExpr("owner AS other", "size AS other_size"),
        "other",
        "left",
    )
    return with_sizes.fillna(0, ["size", "other_size"])


def count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size ``n_shared`` to distinct ``(owner, other, size, other_size)`` pairs.

    Disjoint pairs are dropped. The members of the smaller set are looked up in the larger one, so the cost of a pair
    is proportional to the smaller size.
    """
    # The original pair order can be restored from the sizes, so probe rows need not carry both owners twice.
    size_cols = ("size", "other_size")
    select_by_size = "IF(size <= other_size, {}, {}) AS {}".format
    oriented = pairs.selectExpr(
        select_by_size("owner", "other", "small"),
        select_by_size("other", "owner", "large"),
        *size_cols,
    )
    probes = skew_join(
        oriented, members.selectExpr("owner AS small", "member"), "small"
    )
    matches = skew_join(
        probes,
        members.selectExpr("owner AS large", "member"),
        ["large", "member"],
        "left_semi",
    )
    counts = matches.groupBy("small", "large", *size_cols).agg(
        *named_exprs(n_shared="count(*)")
    )
    return counts.selectExpr(
        select_by_size("small", "large", "owner"),
        select_by_size("large", "small", "other"),
        *size_cols,
        "n_shared",
    )


def top_k_overlaps(members: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return ``(owner, rank, other, n_shared)``: for each set, the ``k`` sets that share the most members with it.

    Ties are broken by the smaller owner. Owner pairs are generated only from rare members, which keeps the pair count
    linear in the input. Frequent members are counted between *equivalence classes* of owners that have the same
    frequent members. A member of every set, or a large group of duplicate sets, therefore produces one class instead
    of a quadratic number of pairs.
    """
    saved = save(members, "members", n_rows="count(*)")
    members = saved.rows
    frequent_members = _find_frequent_members(saved.rows, saved.totals["n_rows"])

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        ranked = top_k(
            pairs.where(f"n_shared >= {int(min_shared)}"),
            ["owner"],
            ["n_shared DESC", "other"],
            k,
        )
        return ranked.select("owner", "rank", "other", "n_shared")

    if frequent_members is None:
        return select_top_pairs(_symmetrize_pairs(_count_pairs(members)))
    classes, class_members = _build_equivalence_classes(
        skew_join(members, frequent_members, "member", "left_semi")
    )
    rare_pairs = _count_rare_candidate_pairs(
        skew_join(members, frequent_members, "member", "left_anti"), classes, min_shared
    )
    final_counts, partial_counts = (
        rare_pairs.where(condition).drop("may_gain")
        for condition in ("NOT may_gain", "may_gain")
    )
    top_rare_pairs = select_top_pairs(
        _symmetrize_pairs(
            _add_class_overlap(partial_counts, classes, class_members).unionByName(
                final_counts
            )
        )
    ).drop("rank")
    candidates = top_rare_pairs.unionByName(
        _top_overlaps_by_class(classes, class_members, k, min_shared)
    )
    return select_top_pairs(
        candidates.groupBy("owner", "other").agg(*named_exprs(n_shared="max(n_shared)"))
    )


def _find_frequent_members(members: DataFrame, n_rows: int) -> DataFrame | None:
    """Return the members above the frequency limit, or None if there are none."""
    counts = (
        members.groupBy("member")
        .agg(*named_exprs(n="count(*)"))
        .where(f"n > {min(COMMON_LIMITS)}")
    )
    pair_count_exprs = {
        f"up_to_{limit}": f"sum(IF(n <= {limit}, n * (n - 1) / 2, 0))"
        for limit in COMMON_LIMITS
    }
    frequent = save(
        counts, "frequent-members", most="coalesce(max(n), 0)", **pair_count_exprs
    )
    max_pairs = PAIRS_PER_ROW * n_rows
    limit = max(
        limit
        for limit in COMMON_LIMITS
        if (frequent.totals[f"up_to_{limit}"] or 0) <= max_pairs
    )
    return (
        frequent.rows.where(f"n > {limit}") if frequent.totals["most"] > limit else None
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, owner, other, other, owner) AS (owner, other)", "n_shared"
    )


def _generate_owner_pairs(rare_members: DataFrame) -> DataFrame:
    """Return one ``(owner < other)`` pair per shared member. Assumes each member is in a bounded number of sets."""
    owner_lists = (
        repartition_for_fanout(rare_members, "member")
        .groupBy("member")
        .agg(*named_exprs(owners="sort_array(collect_list(owner))"))
    )
    exploded = owner_lists.selectExpr("posexplode(owners) AS (index, other)", "owners")
    return exploded.selectExpr("explode(slice(owners, 1, index)) AS owner", "other")


def _count_pairs(rare_members: DataFrame) -> DataFrame:
    return (
        _generate_owner_pairs(rare_members)
        .groupBy("owner", "other")
        .agg(*named_exprs(n_shared="count(*)"))
    )


def _count_rare_candidate_pairs(
    rare_members: DataFrame, classes: DataFrame, min_shared: int
) -> DataFrame:
    """Count pairs like ``_count_pairs``, keeping only those that can reach ``min_shared``.

    ``may_gain`` is true if both owners also have frequent members, so their count may still increase.
    """
    with_class = skew_join(
        rare_members, classes.select("owner", "size"), "owner", "left"
    )
    owner_pairs = _generate_owner_pairs(
        with_class.selectExpr(
            "struct(owner AS key, size IS NOT NULL AS has_class) AS owner", "member"
        )
    )
    pair_cols = named_exprs(
        owner="owner.key",
        other="other.key",
        may_gain="owner.has_class AND other.has_class",
    )
    counts = (
        owner_pairs.select(*pair_cols)
        .groupBy("owner", "other", "may_gain")
        .agg(*named_exprs(n_shared="count(*)"))
    )
    return materialize(
        counts.where(f"may_gain OR n_shared >= {int(min_shared)}"), "rare-pairs"
    )


def _build_equivalence_classes(
    members: DataFrame, min_size: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``group_equal_sets`` and the members of each class's representative (``first_owner``)."""
    classes = materialize(group_equal_sets(members, min_size), "set-classes")
    representatives = classes.where("owner = first_owner").select("owner", "size")
    return classes, materialize(
        skew_join(members, representatives, "owner"), "class-members"
    )


def _add_class_overlap(
    pairs: DataFrame, classes: DataFrame, class_members: DataFrame
) -> DataFrame:
    """Add the overlap between the two owners' equivalence classes to each pair's ``n_shared``."""
    with_classes = skew_join(
        pairs, classes.selectExpr("owner", "first_owner AS class"), "owner", "left"
    )
    with_classes = skew_join(
        with_classes,
        classes.selectExpr("owner AS other", "first_owner AS other_class"),
        "other",
        "left",
    )
    with_classes = materialize(with_classes, "classed-pairs")
    class_pairs = (
        with_classes.selectExpr("class AS owner", "other_class AS other")
        .dropna()
        .distinct()
    )
    overlap = count_shared(
        with_set_sizes(class_pairs, classes), class_members
    ).selectExpr("owner AS class", "other AS other_class", "n_shared AS n_common")
    joined = skew_join(
        with_classes,
        materialize(overlap, "class-overlap"),
        ["class", "other_class"],
        "left",
    )
    return joined.selectExpr(
        "owner", "other", "n_shared + coalesce(n_common, 0) AS n_shared"
    )


def _has_fewer_subsets(match_count_expr: str) -> str:
    return f"size <= {LARGEST_BY_SUBSETS} AND pow(2, size) < {match_count_expr}"


def _enumerate_subsets(members: DataFrame, min_size_expr: str) -> DataFrame:
    """Return ``(owner, size, subset, n_shared)`` for each subset of size ``n_shared`` >= ``min_size_expr``.

    The input sets must be small.
    """
    member_lists = (
        repartition_for_fanout(members, "owner")
        .groupBy("owner", "size")
        .agg(*named_exprs(members="sort_array(collect_list(member))"))
    )
    bitmasks = member_lists.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, int(size)) - 1)) AS mask"
    )
    return bitmasks.where(f"bit_count(mask) >= {min_size_expr}").selectExpr(
        "owner",
        "size",
        "filter(members, (member, place) -> getbit(mask, place) = 1) AS subset",
        "bigint(bit_count(mask)) AS n_shared",
    )


def _join_on_member(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Join on ``member`` without generating the pairs in which both sets are flagged ``by_subsets``."""
    replicated_others = others.withColumn(
        "lane", expr("explode(IF(by_subsets, array(false), array(false, true)))")
    )
    # Join keys that differ in nullability would be cast, causing a second shuffle of one side.
    sides = (
        side.withColumn("member", expr("struct(member, lane IS TRUE AS lane)")).drop(
            "by_subsets", "lane"
        )
        for side in (rows.withColumnRenamed("by_subsets", "lane"), replicated_others)
    )
    return tiled_join(*sides, "member", "n_sets", TILE_ROWS)


def _top_overlaps_by_class(
    classes: DataFrame, class_members: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each owner's top matches, counting frequent members only.

    All owners in a class tie, so only its first ``k`` + 1 can be in a top-k list. The extra one allows for dropping
    the self-match.
    """
    eligible = class_members.where(col("size") >= min_shared)
    with_frequency = skew_join(
        eligible,
        eligible.groupBy("member").agg(*named_exprs(n_sets="count(*)")),
        "member",
    )
    strategies = with_frequency.groupBy("owner", "size").agg(
        *named_exprs(by_subsets=_has_fewer_subsets(f"sum(n_sets) / {int(k) + 1}"))
    )
    with_strategy = materialize(
        skew_join(with_frequency, strategies.drop("size"), "owner"), "class-members"
    )
    sides = (
        with_strategy.selectExpr("member", "n_sets", "by_subsets", f"owner AS {side}")
        for side in ("owner", "other")
    )
    member_overlaps = (
        _join_on_member(*sides)
        .where("owner < other")
        .groupBy("owner", "other")
        .agg(*named_exprs(n_shared="count(*)"))
    )

    # Keep the first k + 1 classes per subset: they all outrank any later class that shares only that subset.
    subsets = _enumerate_subsets(
        with_strategy.where("by_subsets"), str(int(min_shared))
    ).selectExpr("owner", "subset", "n_shared")
    top_per_subset = top_k(subsets, ["subset"], ["owner"], k + 1).selectExpr(
        "subset", "owner AS other"
    )
    subset_matches = (
        skew_join(subsets, top_per_subset, "subset")
        .where("owner <> other")
        .groupBy("owner", "other")
    )
    self_overlaps = classes.where("owner = first_owner").selectExpr(
        "owner", "owner AS other", "size AS n_shared"
    )
    overlaps = (
        _symmetrize_pairs(member_overlaps)
        .unionByName(subset_matches.agg(*named_exprs(n_shared="max(n_shared)")))
        .unionByName(self_overlaps)
    )
    top_classes = top_k(
        overlaps.where(f"n_shared >= {int(min_shared)}"),
        ["owner"],
        ["n_shared DESC", "other"],
        k + 1,
    )
    top_owners = top_k(classes, ["first_owner"], ["owner"], k + 1).selectExpr(
        "first_owner AS other", "owner AS partner"
    )
    top_matches = top_k(
        skew_join(top_classes, top_owners, "other"),
        ["owner"],
        ["n_shared DESC", "partner"],
        k + 1,
    )
    class_matches = top_matches.selectExpr(
        "owner AS first_owner", "partner AS other", "n_shared"
    )
    return (
        skew_join(classes, class_matches, "first_owner")
        .where("owner <> other")
        .select("owner", "other", "n_shared")
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``(owner < other, jaccard)`` for every pair of sets whose Jaccard similarity is at least ``threshold``.

    Equal sets are deduplicated and compared once, through their first owner. Candidates are generated by prefix
    filtering on each set's rarest members, which has no false negatives, and are then verified with exact counts.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    classes, class_members = _build_equivalence_classes(
        materialize(members, "members"), min_size
    )
    candidates = materialize(_candidates(class_members, threshold_ratio), "candidates")
    candidate_owners = candidates.selectExpr(
        "explode(array(owner, other)) AS owner"
    ).distinct()
    candidate_members = materialize(
        skew_join(class_members.drop("size"), candidate_owners, "owner", "left_semi"),
        "compared-members",
    )
    overlaps = count_shared(candidates, candidate_members)
    similar_classes = overlaps.where(
        _meets_jaccard_threshold("n_shared", threshold_ratio)
    ).selectExpr(
        "owner AS class",
        "other AS other_class",
        "n_shared / (size + other_size - n_shared) AS jaccard",
    )
    self_pairs = classes.where("owner = first_owner AND n_owners > 1").selectExpr(
        "owner AS class", "owner AS other_class", "1.0D AS jaccard"
    )
    other_owners = classes.selectExpr(
        "first_owner AS other_class", "owner AS other", "n_owners"
    )
    other_class_sizes = other_owners.where("other = other_class").drop("other")
    class_pairs = skew_join(
        similar_classes.unionByName(self_pairs), other_class_sizes, "other_class"
    )
    owner_class_pairs = skew_join(
        classes.selectExpr("first_owner AS class", "owner"), class_pairs, "class"
    )
    pairs = tiled_join(
        other_owners, owner_class_pairs, "other_class", "n_owners", TILE_ROWS
    )
    return pairs.where("class <> other_class OR owner < other").selectExpr(
        "least(owner, other) AS owner", "greatest(owner, other) AS other", "jaccard"
    )


def _meets_jaccard_threshold(overlap_expr: str, threshold: Fraction) -> str:
    """Build an integer-only SQL predicate that tests whether an overlap reaches the Jaccard ``threshold``."""
    return f"({overlap_expr}) * {threshold.numerator + threshold.denominator} >= (size + other_size) * {threshold.numerator}"


def _candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs ``(owner, other, size <= other_size)`` that may reach the similarity ``threshold`` = t.

    Uses prefix filtering (Bayardo et al. 2007; Xiao et al. 2008). With members ordered by ascending frequency, the
    suffix starting at a similar pair's rarest shared member covers at least 2t / (1 + t) of the smaller set and t of
    the larger, so only the prefixes need to be joined. Prefix cutoffs are computed from each set's frequency
    histogram, which avoids sorting the sets.

    A small set of frequent members has no selective prefix. Two such sets are instead joined on entire subsets of the
    required overlap size, so they match only if they are similar.
    """
    num = threshold.numerator
    denom = threshold.denominator
    with_frequency = skew_join(
        members,
        members.groupBy("member").agg(*named_exprs(n_sets="count(*)")),
        "member",
    )
    histogram = with_frequency.groupBy("owner", "size", "n_sets").agg(
        *named_exprs(n_members="count(*)")
    )
    suffix_sizes = histogram.withColumn(
        "tail", expr("sum(n_members) OVER (PARTITION BY owner ORDER BY n_sets DESC)")
    )
    in_smaller_prefix = f"tail * {num + denom} >= size * {2 * num}"
    in_larger_prefix = f"tail * {denom} >= size * {num}"
    cutoffs = suffix_sizes.groupBy("owner", "size").agg(
        *named_exprs(
            cut=f"max(n_sets) FILTER (WHERE {in_smaller_prefix})",
            rest=f"min(tail - n_members) FILTER (WHERE {in_smaller_prefix})",
            other_cut=f"max(n_sets) FILTER (WHERE {in_larger_prefix})",
            other_rest=f"min(tail - n_members) FILTER (WHERE {in_larger_prefix})",
        )
    )
    strategies = cutoffs.withColumn(
        "by_subsets", expr(_has_fewer_subsets("other_cut"))
    ).drop("size")
    in_prefix = "n_sets BETWEEN 2 AND other_cut"
    with_strategy = materialize(
        skew_join(with_frequency, strategies, "owner").where(
            f"by_subsets OR {in_prefix}"
        ),
        "rarest-members",
    )
    prefix_members = with_strategy.where(in_prefix)
    join_cols = ("member", "n_sets", "by_subsets")
    size_filter = f"(size < other_size OR size = other_size AND owner < other) AND {_meets_jaccard_threshold('size', threshold)}"
    prefix_matches = _join_on_member(
        prefix_members.where("n_sets <= cut").select(
            *join_cols, "owner", "size", "cut", "rest"
        ),
        prefix_members.selectExpr(
            *join_cols,
            "owner AS other",
            "size AS other_size",
            "other_cut",
            "other_rest",
        ),
    ).where(size_filter)
    # All shared members up to the lower cutoff are counted. Any others must be in the suffix of the set with that cutoff.
    upper_bounds = prefix_matches.groupBy("owner", "other", "size", "other_size").agg(
        *named_exprs(at_most="count(*) + max(IF(cut <= other_cut, rest, other_rest))")
    )
    subset_pairs = (
        _find_similar_pairs_by_subset(with_strategy.where("by_subsets"), threshold)
        .where(size_filter)
        .distinct()
    )
    return (
        upper_bounds.where(_meets_jaccard_threshold("at_most", threshold))
        .drop("at_most")
        .unionByName(subset_pairs)
    )


def _find_similar_pairs_by_subset(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(owner, other, size, other_size)`` for small sets, once per shared subset that meets ``threshold``."""
    num = threshold.numerator
    denom = threshold.denominator
    subsets = _enumerate_subsets(members, f"(size * {num} - 1) DIV {denom} + 1")
    shared_subsets = skew_join(
        subsets,
        subsets.groupBy("subset")
        .agg(*named_exprs(n_sets="count(*)"))
        .where("n_sets > 1"),
        "subset",
    )
    owner_subsets = shared_subsets.where(
        f"n_shared >= (size * {2 * num} - 1) DIV {num + denom} + 1"
    )
    other_subsets = shared_subsets.selectExpr(
        "subset", "n_sets", "owner AS other", "size AS other_size"
    )
    pairs = tiled_join(owner_subsets, other_subsets, "subset", "n_sets", TILE_ROWS)
    return pairs.where(_meets_jaccard_threshold("n_shared", threshold)).drop(
        "subset", "n_shared"
    )
