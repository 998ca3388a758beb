"""Rank two-hop friend suggestions exactly, without enumerating all pairs of a hub's neighbours.

Each user's highest-degree neighbours are its *hubs*. A two-hop path between two users is enumerated unless it
passes through a hub of both, so their common neighbour count is the enumerated paths plus their shared hubs.

Path enumeration misses pairs that are connected only through shared hubs. These are covered by *circles*: a circle
is a set of hubs, and its members are the users who have all of them. For a given user, every member of a circle
scores at least as high as one who shares exactly that set and nothing else. Only the top few members in
tie-breaking order can therefore reach the user's top k, so only they are generated as candidates.

Pairs are by far the most numerous rows, so they are not shuffled. Instead, arrays of neighbours and of top circle
members are shuffled to the users who need them, then exploded, aggregated and ranked in tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    compute_degrees,
    expand_by_endpoint,
)
from tieweave.plans.loops import SHUFFLE_PARTITIONS
from tieweave.plans.ordering import Ordering
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join, top_k
from tieweave.session import overridden

SUGGESTION_COUNT = 10

# Cost of one circle lookup per user, measured in enumerated paths. Affects performance only, never the result.
CIRCLE_COST = 64

# Bounds the number of circles per user. Paths through any remaining neighbours are enumerated.
_MAX_HUBS = 16

# Fractions are summed in fixed point at this scale. Summing doubles would make ties depend on row order.
_FIXED_POINT_SCALE = 2**30

# Pairs exploded per task, pairs per user before salting, and the length above which a list is split into chunks.
_PAIRS_PER_TASK = 1_500_000
_PAIRS_PER_PART = 20_000
_LIST_LENGTH = 1_000

# Arcs per shuffle partition when building the lists, even if the session is configured with fewer partitions.
_ARCS_PER_TASK = 500_000

# Users are co-located by host: their highest-degree neighbour whose degree is at most this. Users with the same host
# read many of the same lists, so the copies are adjacent in the shuffle and compress well.
_HOST_DEGREE = 64

# Joins that fan out lists write many times more than they read, so keep their input partitions small.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

_PAIR_COLUMNS = ("user_id", "other")


def friend_suggestions(
    links: DataFrame, count: int = SUGGESTION_COUNT, circle_cost: int = CIRCLE_COST
) -> DataFrame:
    """Return each user's top ``count`` unlinked users by common neighbours, breaking ties by smaller id."""

    def rank_suggestions(pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(~col("is_linked")).selectExpr(
            "part",
            "user_id",
            "other AS suggested_user",
            "walked_routes + shared_hubs AS common_neighbours",
        )
        return select_top_candidates(
            candidates, ["user_id"], "common_neighbours", count
        )

    return generate_candidates(
        materialize(links.select(*LINK_ENDPOINTS)),
        count,
        circle_cost=circle_cost,
        condense=rank_suggestions,
    )


def select_top_candidates(
    candidates: DataFrame, group_cols: Sequence[str], score_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group by ``score_col``, pruning each ``part`` locally before the shuffle."""
    order = [desc(score_col), "suggested_user"]
    local_top_k = top_k(
        candidates, [*group_cols, "part"], order, count, "list_rank"
    ).drop("part", "list_rank")
    return top_k(local_top_k, group_cols, order, count, "list_rank")


def generate_candidates(
    links: DataFrame,
    count: int,
    features: DataFrame | None = None,
    circle_cost: int = CIRCLE_COST,
    notes: DataFrame | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Pair each ``user_id`` with every ``other`` user who could rank in its top ``count``, not counting linked users.

    The candidates are complete for any score that is non-decreasing in ``walked_routes``, ``closeness`` (those paths,
    each weighted by 1 over its intermediate user's degree) and ``shared_hubs``. Ties go to the smaller id. If
    ``features`` gives every user a ``preference``, ties go to the smaller preference instead, and users with no common
    neighbours are candidates too. ``is_leader`` flags candidates who are top members of one of the user's circles,
    and ``is_mutual`` flags pairs that also appear in reverse.

    Avoid joining anything to the pairs. They already carry the features as ``NAME`` and ``other_NAME``, plus any extra
    columns of ``links`` and of ``notes``, which annotates arbitrary pairs ``user_a < user_b``. ``condense`` receives
    the pairs partitioned by ``part``, and only its output is materialized. ``links`` is read several times, so it
    should be materialized first.
    """
    spark = links.sparkSession
    feature_cols = features.drop("user_id").columns if features is not None else []
    link_cols = _link_attribute_columns(links)
    note_cols = _link_attribute_columns(notes)
    partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        math.ceil(2 * links.count() / _ARCS_PER_TASK),
    )
    with _use_small_partitions(spark, partitions):
        users = _with_hubs(links, circle_cost)
        if features is not None:
            users = users.join(features, "user_id")
        profile = struct("host", "hubs", *feature_cols).alias("profile")
        users = materialize(users.select("user_id", "degree", "routes", profile))
        user_loads = MaterializedResult(
            _with_load_estimate(
                users, count, notes, by_preference=features is not None
            ),
            "load",
            load=F.sum("load"),
        )
        candidate_lists = _build_candidate_lists(
            links, user_loads.rows, count, circle_cost, feature_cols, notes
        )

    total_load = user_loads["load"] or 1
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_load / _PAIRS_PER_PART)
    )
    num_tasks = max(min_tasks, math.ceil(total_load / _PAIRS_PER_TASK))
    pairs = _aggregate_pairs(
        _split_skewed_lists(candidate_lists, feature_cols, note_cols).repartition(
            num_tasks, "part"
        ),
        feature_cols,
        link_cols,
        note_cols,
    )
    with _use_small_partitions(spark, num_tasks):
        return materialize(condense(pairs))


def _use_small_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count, letting AQE coalesce partitions only while they stay small."""
    conf_keys = (
        SHUFFLE_PARTITIONS,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return overridden(
        spark, {**_SMALL_PARTITION_CONF, **dict.fromkeys(conf_keys, str(partitions))}
    )


def _link_attribute_columns(pairs: DataFrame | None) -> list[str]:
    return [] if pairs is None else pairs.drop(*LINK_ENDPOINTS).columns


def _with_load_estimate(
    users: DataFrame, count: int, notes: DataFrame | None, by_preference: bool
) -> DataFrame:
    """Add ``load``, an upper bound on each user's pair count, and ``profile.parts``, the salt buckets it needs.

    Circle sizes are counted because degrees do not predict them: ten hubs give about a thousand circles, which may
    be large or nearly empty.
    """
    members = _circle_members(users, count, by_preference).select(
        "user_id", "circle", "needed"
    )
    circle_sizes = members.groupBy("circle").agg(F.count("*").alias("members"))

    # Members of a single-hub circle still enumerate paths through the hub to its neighbours outside the circle.
    circle_sizes = circle_sizes.join(
        users.selectExpr("array(user_id) AS circle", "degree"), "circle", "left"
    )
    entries_expr = "least(needed, members) + coalesce(degree - members, 0) AS entries"
    entry_counts = skew_join(members, materialize(circle_sizes), "circle").selectExpr(
        "user_id", entries_expr
    )
    if notes is not None:
        entry_counts = entry_counts.unionByName(
            compute_degrees(notes).withColumnRenamed("degree", "entries")
        )
    users = users.join(
        entry_counts.groupBy("user_id").agg(F.sum("entries").alias("entries")),
        "user_id",
        "left",
    )
    load = expr("degree + routes + coalesce(entries, 0)")
    profile = col("profile").withField("parts", ceil(load / _PAIRS_PER_PART))
    return users.select(
        "user_id", "degree", profile.alias("profile"), load.alias("load")
    )


def _build_candidate_lists(
    links: DataFrame,
    users: DataFrame,
    count: int,
    circle_cost: int,
    feature_cols: Sequence[str],
    notes: DataFrame | None,
) -> DataFrame:
    """Build each user's candidate lists (``others``) from its neighbours, circles and annotated pairs."""
    profiles = users.drop("degree")
    arcs = skew_join(expand_by_endpoint(links, other="via"), profiles, "user_id")
    arcs = arcs.unionByName(
        profiles.selectExpr("*", "user_id AS via"), allowMissingColumns=True
    )
    high_degree_users = users.filter(
        col("degree") > min(circle_cost, _LIST_LENGTH)
    ).selectExpr("user_id AS via", "degree")
    arcs = skew_join(arcs, materialize(high_degree_users), "via", "left")

    link_cols = _link_attribute_columns(links)
    walks = _two_hop_walks(
        MaterializedResult(_neighbour_lists(arcs, link_cols)).on_all_cores(),
        feature_cols,
        link_cols,
    )
    candidate_dfs = [
        walks,
        _top_circle_members(
            users, count, feature_cols, by_preference=bool(feature_cols)
        ),
    ]
    if notes is not None:
        annotated_lists = _annotated_pair_lists(
            notes, walks.schema["others"].dataType, _link_attribute_columns(notes)
        )
        candidate_dfs.append(
            skew_join(annotated_lists, _without_hubs(profiles), "user_id")
        )
    return reduce(
        lambda rows, df: rows.unionByName(df, allowMissingColumns=True), candidate_dfs
    )


def _without_hubs(rows: DataFrame) -> DataFrame:
    return rows.withColumn("profile", col("profile").dropFields("hubs"))


def _with_hubs(links: DataFrame, circle_cost: int) -> DataFrame:
    """Compute each user's ``degree``, sorted ``hubs``, path count through non-hubs (``routes``) and ``host`` key.

    Each extra hub doubles a user's circles, so a neighbour becomes a hub only if enumerating its paths costs more.
    """

    def build_host_key(user_col: str, degree_col: str) -> str:
        return f"if({degree_col} <= {_HOST_DEGREE}, shiftleft({degree_col}, 32) + hash({user_col}), null)"

    degrees = materialize(compute_degrees(links))
    neighbour_degrees = skew_join(
        expand_by_endpoint(links.select(*LINK_ENDPOINTS)),
        degrees.toDF("neighbour", "popularity"),
        "neighbour",
    )
    neighbour_stats = neighbour_degrees.groupBy("user_id").agg(
        F.count("*").alias("degree"),
        F.sum("popularity").alias("routes"),
        expr(f"max({build_host_key('neighbour', 'popularity')}) AS host"),
    )
    high_degree_users = materialize(
        degrees.filter(col("degree") > circle_cost).toDF("neighbour", "popularity")
    )
    neighbour_degrees = skew_join(
        expand_by_endpoint(links.select(*LINK_ENDPOINTS)),
        high_degree_users,
        "neighbour",
    )
    hubs = (
        top_k(
            neighbour_degrees,
            ["user_id"],
            [desc("popularity"), "neighbour"],
            _MAX_HUBS,
            "place",
        )
        .filter(col("popularity") > circle_cost * F.pow(2, col("place") - 1))
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("neighbour")).alias("hubs"),
            F.sum("popularity").alias("spared"),
        )
    )
    return neighbour_stats.join(hubs, "user_id", "left").selectExpr(
        "user_id",
        "degree",
        "coalesce(hubs, array()) AS hubs",
        "routes - coalesce(spared, 0) AS routes",
        f"coalesce(greatest(host, {build_host_key('user_id', 'degree')}), user_id) AS host",
    )


def _collect_member_arrays(
    members: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Collect each group into an ``others`` struct of id and feature arrays, plus one array per extra column.

    Parallel arrays take a fraction of the space of an array of structs.
    """
    member = struct(
        "user_id", *(f"profile.{name}" for name in feature_cols), *extra_cols
    )
    others = struct(
        *(col(f"members.{name}").alias(name) for name in ("user_id", *feature_cols))
    )
    grouped = members.groupBy(*group_cols).agg(collect_list(member).alias("members"))
    return grouped.select(
        *group_cols,
        others.alias("others"),
        *(col(f"members.{name}").alias(name) for name in extra_cols),
    )


def _neighbour_lists(arcs: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Build adjacency lists (``members``) per ``via``, with separate lists for users who have it as a hub.

    Only high-degree users have several lists. No list is long, so the arcs are shuffled as rows: partially
    aggregated lists would take more space.
    """
    salt_expr = f"pmod(xxhash64(user_id), ceil(degree / {_LIST_LENGTH})) AS piece"
    group_cols = ["via", "degree", "stays", "piece"]
    arcs = arcs.selectExpr(
        "*", "array_contains(profile.hubs, via) AS stays", salt_expr
    ).repartition(*group_cols)
    members = collect_list(struct("user_id", "profile", *link_cols))
    return arcs.groupBy(*group_cols).agg(members.alias("members")).drop("piece")


def _annotated_pair_lists(
    notes: DataFrame, others: StructType, note_cols: Sequence[str]
) -> DataFrame:
    """Build a single-element list for both users of each annotated pair, leaving the other user's features null."""
    null_fields = (
        lit(None).cast(field.dataType).alias(field.name) for field in others.fields[1:]
    )
    return expand_by_endpoint(notes, other="other").select(
        "user_id",
        struct(array("other").alias("user_id"), *null_fields).alias("others"),
        *(array(name).alias(name) for name in note_cols),
    )


def _two_hop_walks(
    adjacency: DataFrame, feature_cols: Sequence[str], link_cols: Sequence[str]
) -> DataFrame:
    """Return each link to a ``via`` and its onward paths, in both directions, unless ``via`` is a hub of both ends.

    Paths through a user start at the members of its adjacency lists, so only high-degree users with several lists
    need a join. Hub arrays would dominate the list size, so they are reduced to a ``shared_hubs`` count here.
    """
    profile_arrays = (
        col(f"members.profile.{name}").alias(name) for name in ("hubs", *feature_cols)
    )
    adjacency = adjacency.select(
        "*",
        struct(col("members.user_id").alias("user_id"), *profile_arrays).alias(
            "others"
        ),
        expr(
            "coalesce(degree, size(array_remove(members.user_id, via))) AS via_degree"
        ),
    )
    first_hops = adjacency.selectExpr("*", "inline(members)").filter("user_id <> via")

    target_hub_flags = expr("explode(if(stays, array(false), array(false, true)))")
    high_degree_hops = (
        first_hops.filter("degree IS NOT NULL")
        .drop("others")
        .withColumn("stays", target_hub_flags)
    )
    chunks = adjacency.filter("degree IS NOT NULL").select("via", "stays", "others")
    paths = first_hops.filter("degree IS NULL").unionByName(
        skew_join(high_degree_hops, chunks.hint("merge"), ["via", "stays"])
    )

    shared_count_expr = "tinyint(aggregate(hubs, 0, (found, hub) -> if(array_contains(profile.hubs, hub), found + 1, found)))"
    shared_hubs = expr(
        f"if(size(profile.hubs) > 0, transform(others.hubs, hubs -> {shared_count_expr}), null)"
    )
    paths = paths.withColumns(
        {"shared_hubs": shared_hubs, "others": col("others").dropFields("hubs")}
    )
    return _without_hubs(
        paths.select(
            "user_id",
            "profile",
            "others",
            "shared_hubs",
            "via",
            "via_degree",
            *link_cols,
        )
    )


def _split_skewed_lists(
    candidate_lists: DataFrame, feature_cols: Sequence[str], note_cols: Sequence[str]
) -> DataFrame:
    """Add the partition key ``part``. Lists of users with too many pairs are exploded and salted by candidate id."""

    def build_slice_expr(array_col: str) -> str:
        return f"if(entry = 0, {array_col}, slice({array_col}, entry, 1))"

    fields = ", ".join(
        f"{build_slice_expr(f'others.{name}')} AS {name}"
        for name in candidate_lists.schema["others"].dataType.names
    )
    entry_expr = "explode(if(profile.parts > 1, sequence(1, size(others.user_id)), array(0))) AS entry"
    sliced_arrays = {
        name: expr(build_slice_expr(name))
        for name in ("shared_hubs", "leads_too", *note_cols)
    }
    partition_key_expr = "if(entry = 0, profile.host, xxhash64(user_id, pmod(xxhash64(others.user_id[0]), profile.parts)))"
    return (
        candidate_lists.selectExpr("*", entry_expr)
        .withColumns({"others": expr(f"struct({fields})"), **sliced_arrays})
        .withColumns(
            {
                "part": expr(partition_key_expr),
                **{name: col("profile")[name] for name in feature_cols},
            }
        )
        .drop("entry", "profile")
    )


def _aggregate_pairs(
    candidate_lists: DataFrame,
    feature_cols: Sequence[str],
    link_cols: Sequence[str],
    note_cols: Sequence[str],
) -> DataFrame:
    """Explode the candidate lists and aggregate by pair. An entry with ``other = via`` represents the direct link."""
    entries = candidate_lists.selectExpr(
        "*", "posexplode(others.user_id) AS (entry, other)"
    )
    entries = filter_valid_endpoints(entries, _PAIR_COLUMNS).filter(
        "leads_too IS NULL OR leads_too[entry] IS NOT NULL"
    )
    pairs = entries.groupBy("part", *_PAIR_COLUMNS).agg(
        expr("count_if(other <> via) AS walked_routes"),
        expr(
            f"sum(if(other <> via, {_FIXED_POINT_SCALE} div via_degree, 0)) / {_FIXED_POINT_SCALE} AS closeness"
        ),
        expr("max(coalesce(shared_hubs[entry], circle_hubs, 0)) AS shared_hubs"),
        expr("bool_or(other <=> via) AS is_linked"),
        expr("max(leads_too[entry]) AS leads_too"),
        *(expr(f"max({name}) AS {name}") for name in feature_cols),
        *(expr(f"max(others.{name}[entry]) AS other_{name}") for name in feature_cols),
        *(expr(f"max(if(other = via, {name}, null)) AS {name}") for name in link_cols),
        *(expr(f"max({name}[entry]) AS {name}") for name in note_cols),
    )
    is_mutual_expr = "walked_routes > 0 OR is_linked OR leads_too <=> true AS is_mutual"
    flagged_pairs = pairs.selectExpr(
        "*", is_mutual_expr, "leads_too IS NOT NULL AS is_leader"
    )
    return flagged_pairs.filter("is_mutual OR is_leader").drop("leads_too")


def _circle_members(users: DataFrame, count: int, by_preference: bool) -> DataFrame:
    """Return one row per user and ``circle``, with the number of top members ``needed`` to get ``count`` unlinked ones.

    Subsets of the user's hubs are enumerated as bitmasks. Subset 0 is the circle that contains every user.
    """
    members = users.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(profile.hubs)) - 1)) AS subset"
    )
    circle_expr = (
        "filter(profile.hubs, (hub, place) -> getbit(subset, place) = 1) AS circle"
    )
    members = members.selectExpr("*", circle_expr, f"degree + {count + 1} AS needed")
    return (members if by_preference else members.filter("subset > 0")).drop(
        "degree", "subset"
    )


def _top_circle_members(
    users: DataFrame, count: int, feature_cols: Sequence[str], by_preference: bool
) -> DataFrame:
    """Build lists of the top-ranked members that each user needs from each of its circles.

    ``leads_too`` indicates whether each member also needs the user, and is null for members past the user's cutoff.
    A top member is also a top member of the circle of all hubs it shares with the user. A pair's maximum
    ``circle_hubs`` therefore equals its shared hub count, so the users' hub arrays need not be shuffled.
    """
    members = _without_hubs(_circle_members(users, count, by_preference))
    order = ["user_id"]
    if by_preference:
        members = members.selectExpr("*", "profile.preference")
        order = ["preference", "user_id"]
    ranked = materialize(Ordering(["circle"], order).number(members, "place"))

    # "Top N" is a range condition. Rank buckets that double in size turn it into an equi-join on a few keys.
    bucketed = ranked.withColumn("band", _rank_bucket(col("place")))
    member_lists = _collect_member_arrays(
        bucketed, ["circle", "band"], feature_cols, ["place", "needed"]
    )
    lookups = ranked.selectExpr(
        "circle", "user_id", "profile", "place AS own_place", "needed AS own_needed"
    )
    lookups = lookups.withColumn(
        "band", explode(sequence(_rank_bucket(lit(1)), _rank_bucket(col("own_needed"))))
    )
    reciprocal_expr = "zip_with(place, needed, (at, needs) -> if(at <= own_needed, own_place <= needs, null)) AS leads_too"
    joined = skew_join(lookups, member_lists, ["circle", "band"])
    return joined.selectExpr(
        "user_id", "profile", "others", reciprocal_expr, "size(circle) AS circle_hubs"
    )


def _rank_bucket(place: Column) -> Column:
    """Map a rank to its bucket: 1 to 16, 17 to 32, 33 to 64 and so on, with at most ``_LIST_LENGTH`` ranks each."""
    log_bucket = ceil(log2(least(greatest(place, lit(16)), lit(_LIST_LENGTH))))
    return log_bucket + floor((place - 1) / _LIST_LENGTH)
