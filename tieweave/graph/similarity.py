"""Find pairs of users with nearly the same neighbours, such as duplicate accounts.

Prefix filtering orders each user's neighbours by ascending degree. Two sets with enough overlap must share
an element in their prefixes, so users are only compared when they share a rare neighbour; hubs sort last
and generate no candidates. No qualifying pair is missed (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008).

Most candidates are still dissimilar. A bitmap *signature* of a few words, in which each neighbour flips one bit,
prunes them cheaply: the Hamming distance between two signatures is at most the number of unshared neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, least, lit

from tieweave.operators.edges import expand_by_endpoint, sort_endpoints
from tieweave.plans.ordering import Ordering
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join

_PAIR_COLUMNS = ("smaller", "larger")
_SIGNATURE_COLUMNS = ("word_0", "word_1")


def similar_users(
    links: DataFrame, min_jaccard: float = 0.5, min_common: int = 5
) -> DataFrame:
    """Return all pairs with at least ``min_common`` common neighbours and Jaccard similarity >= ``min_jaccard``."""
    if not 0 < min_jaccard <= 1 or min_common < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1] and min_common must be positive"
        )
    arcs = _rank_neighbours_by_rarity(materialize(links), min_common)
    candidates = _find_candidate_pairs(arcs, min_jaccard, min_common)

    smaller_neighbours = skew_join(
        candidates, arcs.selectExpr("user_id AS smaller", "neighbour"), "smaller"
    )
    shared_neighbours = skew_join(
        smaller_neighbours,
        arcs.selectExpr("user_id AS larger", "neighbour"),
        ["larger", "neighbour"],
    )
    common_count = col("common_neighbours")
    jaccard = common_count / (
        col("smaller_degree") + col("larger_degree") - common_count
    )
    return (
        shared_neighbours.groupBy(*candidates.columns)
        .agg(count("*").alias("common_neighbours"))
        .select(*sort_endpoints(_PAIR_COLUMNS), common_count, jaccard.alias("jaccard"))
        .filter((common_count >= min_common) & (col("jaccard") >= min_jaccard))
    )


def _rank_neighbours_by_rarity(links: DataFrame, min_degree: int) -> DataFrame:
    """Return the arcs of users with at least ``min_degree`` links, with each user's ``degree`` and signature.

    Neighbours are ranked by ascending degree, and ``left`` is the number ranked after each one.
    """
    bit_index = f"int(pmod(xxhash64(neighbour), {64 * len(_SIGNATURE_COLUMNS)}))"
    signature_aggs = (
        expr(
            f"bit_xor(if({bit_index} div 64 = {i}, shiftleft(1L, {bit_index} % 64), 0L)) AS {word}"
        )
        for i, word in enumerate(_SIGNATURE_COLUMNS)
    )
    users = materialize(
        expand_by_endpoint(links)
        .groupBy("user_id")
        .agg(count("*").alias("degree"), *signature_aggs)
    )
    neighbour_degrees = users.selectExpr("user_id AS neighbour", "degree AS popularity")
    arcs = skew_join(expand_by_endpoint(links), neighbour_degrees, "neighbour")
    ranked = Ordering(["user_id"], ["popularity", "neighbour"]).number(arcs, "place")
    ranked = skew_join(ranked, users.filter(col("degree") >= min_degree), "user_id")
    return materialize(
        ranked.selectExpr(
            "user_id",
            "neighbour",
            "degree",
            "degree - place AS left",
            *_SIGNATURE_COLUMNS,
        )
    )


def _find_candidate_pairs(
    arcs: DataFrame, min_jaccard: float, min_common: int
) -> DataFrame:
    """Return the pairs that could still reach the required overlap, with the lower-degree user as ``smaller``."""

    def required_overlap(overlap: Column) -> Column:
        # The epsilon stops floating-point error from rounding a product such as 0.1 * 30 up past 3.
        return greatest(lit(min_common), ceil(overlap - 1e-6))

    def select_prefix(side: str, overlap: Column) -> DataFrame:
        return arcs.filter(col("left") + 1 >= required_overlap(overlap)).selectExpr(
            "neighbour",
            f"user_id AS {side}",
            *(
                f"{name} AS {side}_{name}"
                for name in ("degree", "left", *_SIGNATURE_COLUMNS)
            ),
        )

    overlap_ratio = min_jaccard / (1 + min_jaccard)
    min_overlap = required_overlap(
        overlap_ratio * (col("smaller_degree") + col("larger_degree"))
    )
    max_suffix_overlap = least("smaller_left", "larger_left")
    is_ordered = expr("(smaller_degree, smaller) < (larger_degree, larger)")
    hamming_distance = sum(
        expr(f"bit_count(smaller_{word} ^ larger_{word})")
        for word in _SIGNATURE_COLUMNS
    )
    passes_signature_filter = (
        col("smaller_degree") + col("larger_degree") - hamming_distance
        >= 2 * min_overlap
    )
    larger_prefix = select_prefix("larger", min_jaccard * col("degree"))
    prefix_matches = skew_join(
        larger_prefix,
        select_prefix("smaller", 2 * overlap_ratio * col("degree")),
        "neighbour",
    )
    return (
        prefix_matches.filter(
            is_ordered
            & (col("smaller_degree") >= min_overlap)
            & passes_signature_filter
        )
        .groupBy(*_PAIR_COLUMNS, "smaller_degree", "larger_degree")
        .agg((count("*") + F.min(max_suffix_overlap)).alias("at_most"))
        .filter(col("at_most") >= min_overlap)
        .drop("at_most")
    )
