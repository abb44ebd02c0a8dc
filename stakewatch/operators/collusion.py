"""Detect collusion from mirrored bets: the same stake, game and currency in the same second.

Such a combination is a *move*, and the players who made it are its *group* (sized by the ``crowd`` column).
Two players are linked if they share moves in three distinct clock hours. Most groups are small and are
expanded into per-player adjacency lists, partitioned by player so that each pair is counted in one task.
Coincidental matches grow quadratically with bets per second, so the lists are shuffled as compressed
payloads, and each task emits only the pairs with enough matches.

Skew needs a separate path: a hot move during a traffic spike can have too many players to enumerate all
pairs, and the lists of a high-volume player do not fit in one task. For these players, candidate pairs
that share *two* moves are generated, following Chiba and Nishizeki's (1985) four-cycle search, and only
those candidates are fully verified. No moves or players are dropped, so the result is exact.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.clock import HOUR_SECS, period_index
from stakewatch.operators.crowds import gather, pack, tally
from stakewatch.operators.graph import symmetrize_edges, connected_components, diffuse
from stakewatch.operators.relational import (
    broadcast_if_small,
    drop_nulls,
    find_hot_digests,
    find_hot_keys,
    join_totals,
    skew_safe_join,
)
from stakewatch.operators.verdicts import FRAUD, get_latest_verdicts
from stakewatch.sources.folders import materialize

LINK_HOURS = 3

# Up to this group size, a direct self-join on the move is the cheapest way to generate pairs.
SMALL_CROWD = 16
# The equivalent limit for adjacency lists, which are much cheaper than one row per pair.
LISTED_CROWD = 256

_MOVE = ["event_time", "game_name", "currency_code", "bet"]
_ROWS_PER_TASK = 1_000_000


def _estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Return enough partitions for each task to hold its share of ``row_count`` rows in memory."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )


def _group_players_by_move(
    valid_bets: DataFrame, busy: DataFrame, rows: int
) -> DataFrame:
    """Collect the ``players`` of each shared move. Those not in ``busy`` sort first and are counted in ``quiet``."""
    busy_flags = F.broadcast(busy.withColumn("is_busy", F.lit(True)))
    partitioned = valid_bets.repartition(
        _estimate_num_partitions(valid_bets, rows), F.xxhash64(*_MOVE)
    ).join(busy_flags, "player_id", "left")
    schema = valid_bets.select(
        *_MOVE, F.array("player_id").alias("players"), F.lit(0).alias("quiet")
    ).schema
    return partitioned.fillna(False, "is_busy").mapInArrow(
        partial(gather, _MOVE), schema
    )


def _enumerate_linked_pairs(groups: DataFrame) -> DataFrame:
    """Return the pairs linked by ``groups`` that include at least one non-busy (``quiet``) player."""
    groups = groups.filter(F.col("quiet") > 0)
    group_size = F.size("players")
    (ordered_pair_count,) = groups.agg(
        F.coalesce(F.sum(group_size.cast("long") * (group_size - 1)), F.lit(0))
    ).first()
    num_partitions = _estimate_num_partitions(groups, ordered_pair_count // 2)
    hosts = F.slice("players", 1, F.least("quiet", group_size - 1))
    # A pair is always keyed by the same player (its host), so all its matches land in one partition.
    partition_ids = F.transform(
        hosts, lambda host: F.pmod(F.xxhash64(host), F.lit(num_partitions)).cast("int")
    )
    routed_groups = groups.select(
        F.unix_micros("event_time").alias("micros"),
        "game_name",
        "players",
        partition_ids.alias("tasks"),
    )
    payloads = routed_groups.mapInArrow(
        partial(pack, 4 * _ROWS_PER_TASK), "task int, lists binary"
    )
    player_id_type = groups.schema["players"].dataType.elementType
    count_columns = ["mirrored_bets", "hour_count", "game_count"]
    time_columns = ["first_time", "last_time"]
    schema = [
        f"{side} {player_id_type.simpleString()}" for side in ("host", "partner")
    ] + [f"{n} long" for n in count_columns + time_columns]
    pair_stats = payloads.repartitionById(num_partitions, "task").mapInArrow(
        partial(tally, LINK_HOURS), ", ".join(schema)
    )
    return pair_stats.filter(F.col("hour_count") >= LINK_HOURS).select(
        F.least("host", "partner").alias("player_a"),
        F.greatest("host", "partner").alias("player_b"),
        *count_columns,
        *[F.timestamp_micros(name).alias(name) for name in time_columns],
    )


def _find_shared_moves(valid_bets: DataFrame) -> DataFrame:
    """Return ``player_id``, ``move``, ``hour`` and group size (``crowd``) for moves made by multiple players."""
    valid_bets = valid_bets.withColumn("digest", F.xxhash64(*_MOVE))
    # Most moves occur once, so counting hashes is a cheap prefilter. A collision only retains an extra row.
    repeated_digests = valid_bets.groupBy("digest").count().filter(F.col("count") > 1)
    player_moves = (
        join_totals(valid_bets, repeated_digests, ["digest"], "count")
        .select("player_id", *_MOVE)
        .distinct()
    )
    group_sizes = (
        player_moves.groupBy(*_MOVE)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return skew_safe_join(player_moves, group_sizes, _MOVE).select(
        "player_id",
        F.struct(*_MOVE).alias("move"),
        period_index("event_time", HOUR_SECS).alias("hour"),
        "crowd",
    )


def _apply_prefix_filter(shared_moves: DataFrame) -> DataFrame:
    """Prune shared moves while guaranteeing that every linked pair still matches in two distinct hours.

    Hours are ranked globally by their largest group, and each player's top-ranked hour is dropped.
    Of a linked pair's three common hours, the two lower-ranked ones cannot be top for either player.
    Adds each player's shared move count as ``moves``.
    """
    hourly_peaks = shared_moves.groupBy("hour").agg(F.max("crowd").alias("peak"))
    player_stats = (
        skew_safe_join(shared_moves, hourly_peaks, ["hour"])
        .groupBy("player_id")
        .agg(
            F.count("*").alias("moves"),
            F.max(F.struct("peak", "hour"))["hour"].alias("top_hour"),
        )
        .filter(F.col("moves") >= LINK_HOURS)
    )
    return (
        skew_safe_join(shared_moves, player_stats, ["player_id"])
        .filter(F.col("hour") != F.col("top_hour"))
        .drop("top_hour")
    )


def _join_cooccurring_players(
    busy_side: DataFrame, quiet_side: DataFrame, place: list[str]
) -> DataFrame:
    """Pair each ``busy_side`` player with every less active ``quiet_side`` player on the join keys ``place``."""
    rank = F.struct("moves", "player_id")
    joined = skew_safe_join(
        quiet_side.select(*place, rank.alias("quiet")),
        busy_side.select(*place, "hour", rank.alias("busy")),
        place,
    )
    return joined.filter(F.col("quiet") < F.col("busy")).select(
        F.col("quiet.player_id").alias("quiet"),
        F.col("busy.player_id").alias("busy"),
        "hour",
    )


def _build_composite_move_keys(
    large_group_probes: DataFrame, probes: DataFrame
) -> DataFrame:
    """Combine each of a player's large-group moves with each of their smaller-group probes in another hour.

    In a dense ring the same players share many second moves and would be paired once for each. When that
    costs more than pairing the whole group once, ``second_move`` is set to null to join on the move alone.
    """
    size_rank = F.struct("crowd", "hour")
    second_moves = probes.select(
        "player_id", F.col("move").alias("second_move"), size_rank.alias("second_size")
    )
    composite_keys = materialize(
        skew_safe_join(large_group_probes, second_moves, ["player_id"])
        .filter(
            (F.col("second_size") < size_rank)
            & (F.col("second_size.hour") != F.col("hour"))
        )
        .drop("second_size")
    )
    key_counts_by_move = (
        composite_keys.groupBy("move", "crowd", "second_move")
        .count()
        .groupBy("move", "crowd")
    )
    density_flags = key_counts_by_move.agg(
        (F.sum(F.pow("count", 2)) > F.pow("crowd", 2)).alias("is_tight")
    ).drop("crowd")
    second_move = F.when(~F.col("is_tight"), F.col("second_move"))
    return (
        skew_safe_join(composite_keys, density_flags, ["move"])
        .withColumn("second_move", second_move)
        .distinct()
    )


def _generate_candidate_pairs(probes: DataFrame, small_group_limit: int) -> DataFrame:
    """Generate candidates covering all pairs that share probes in two hours, as ``quiet`` and ``busy`` by move count.

    Each probe is either joined directly to its group or combined with the player's other moves into
    composite keys, whichever is cheaper. The direct join finds a pair if its more active player was joined
    to both groups. Otherwise the larger group was too big for both players, and the composite-key join does.
    """
    use_direct_join = F.col("crowd") <= F.greatest("moves", F.lit(small_group_limit))
    direct_pairs = (
        _join_cooccurring_players(probes.filter(use_direct_join), probes, ["move"])
        .groupBy("quiet", "busy")
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
        .filter(F.col("first_hour") < F.col("last_hour"))
        .select("quiet", "busy")
    )
    large_group_probes = probes.filter(~use_direct_join)
    if large_group_probes.isEmpty():
        return direct_pairs
    composite_keys = _build_composite_move_keys(large_group_probes, probes)
    return direct_pairs.union(
        _join_cooccurring_players(
            composite_keys, composite_keys, ["move", "second_move"]
        ).drop("hour")
    ).distinct()


def _find_candidate_matches(valid_bets: DataFrame, small_group_limit: int) -> DataFrame:
    """Return one row per candidate pair and shared move, covering all pairs that share probes in two hours."""
    shared_moves = materialize(_find_shared_moves(valid_bets))
    candidates = _generate_candidate_pairs(
        materialize(_apply_prefix_filter(shared_moves)), small_group_limit
    )

    # Expand the less active player's moves, then semi-join to keep those the other player also made.
    candidate_moves = skew_safe_join(
        candidates,
        shared_moves.select(F.col("player_id").alias("quiet"), "move"),
        ["quiet"],
    )
    matches = skew_safe_join(
        candidate_moves,
        shared_moves.select(F.col("player_id").alias("busy"), "move"),
        ["busy", "move"],
        "left_semi",
    )
    return matches.select("quiet", "busy", "move.event_time", "move.game_name")


def _aggregate_linked_pairs(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy(
            F.least("quiet", "busy").alias("player_a"),
            F.greatest("quiet", "busy").alias("player_b"),
        )
        .agg(
            F.count("*").alias("mirrored_bets"),
            F.size(F.collect_set(period_index("event_time", HOUR_SECS)))
            .cast("long")
            .alias("hour_count"),
            F.size(F.collect_set("game_name")).cast("long").alias("game_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("hour_count") >= LINK_HOURS)
    )


def find_mirror_pairs(
    bets: DataFrame, small_group_limit: int = LISTED_CROWD
) -> DataFrame:
    """Return one row per linked pair, with the bet, hour and game counts and time span of its mirrored bets.

    ``small_group_limit`` only shifts work between exact search strategies; it never changes the result.
    """
    valid_bets = (
        drop_nulls(bets, "player_id", *_MOVE)
        .filter(F.col("bet") > 0)
        .select("player_id", *_MOVE)
    )
    busy = materialize(
        find_hot_keys(
            valid_bets.groupBy("player_id").count(), ["player_id"], "count"
        ).drop("count")
    )
    hashed_bets = valid_bets.withColumn("digest", F.xxhash64(*_MOVE))
    row_count = bets.count()
    hot_digests = materialize(find_hot_digests(hashed_bets, row_count))
    regular_bets, hot_bets = (
        hashed_bets.join(F.broadcast(hot_digests), "digest", how).drop("digest")
        for how in ("anti", "semi")
    )
    hot_bets = (
        hot_bets.limit(0) if hot_digests.isEmpty() else materialize(hot_bets.distinct())
    )
    groups = materialize(_group_players_by_move(regular_bets, busy, row_count))
    is_small = F.size("players") <= small_group_limit
    pairs = _enumerate_linked_pairs(groups.filter(is_small))

    # The adjacency lists cover all of a pair's matches, unless each player is either busy or in a large group.
    exploded_player = F.explode("players").alias("player_id")
    large_group_players = (
        groups.filter(~is_small)
        .select(exploded_player)
        .union(hot_bets.select("player_id"))
    )
    skewed_players = materialize(large_group_players.union(busy).distinct())
    if skewed_players.limit(2).count() < 2:
        return pairs
    skewed_players = broadcast_if_small(skewed_players)
    output_columns = pairs.columns
    for side in ("a", "b"):
        skew_flags = skewed_players.select(
            F.col("player_id").alias(f"player_{side}"), F.lit(True).alias(side)
        )
        pairs = skew_safe_join(pairs, skew_flags, [f"player_{side}"], "left")
    player_moves = groups.select(exploded_player, *_MOVE).unionByName(hot_bets)
    skewed_moves = materialize(
        skew_safe_join(player_moves, skewed_players, ["player_id"], "left_semi")
    )
    skewed_pairs = _aggregate_linked_pairs(
        _find_candidate_matches(skewed_moves, min(small_group_limit, SMALL_CROWD))
    )
    return (
        pairs.filter(F.col("a").isNull() | F.col("b").isNull())
        .select(*output_columns)
        .union(skewed_pairs)
    )


def build_mirror_edges(bets: DataFrame) -> DataFrame:
    """Materialize the linked pairs as an edge list with columns ``a`` and ``b``."""
    return materialize(
        find_mirror_pairs(bets).select(
            F.col("player_a").alias("a"), F.col("player_b").alias("b")
        )
    )


def compute_player_degrees(links: DataFrame) -> DataFrame:
    """Return the degree (number of direct neighbors) of each linked ``player_id`` as ``player_links``."""
    return (
        symmetrize_edges(links)
        .groupBy(F.col("node").alias("player_id"))
        .agg(F.count("*").alias("player_links"))
    )


def find_collusion_rings(links: DataFrame) -> DataFrame:
    """Return each linked player's ring (connected component) and its size. ``ring_id`` is its smallest player ID."""
    members = (
        connected_components(links)
        .toDF("player_id", "ring_id")
        .join(compute_player_degrees(links), "player_id")
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.shiftright(F.sum("player_links"), 1).alias("ring_links"),
    )
    return skew_safe_join(members, ring_stats, ["ring_id"]).select(
        "player_id", "ring_id", "ring_size", "ring_links", "player_links"
    )


def propagate_risk(
    links: DataFrame, reviews: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a ``risk`` score from 0 to 1 for each linked player by diffusion from confirmed fraud cases."""
    fraud_seeds = (
        get_latest_verdicts(reviews)
        .filter(F.col("label") == FRAUD)
        .select(F.col("player_id").alias("node"))
    )
    return diffuse(links, fraud_seeds, steps=steps, damping=damping).toDF(
        "player_id", "known_fraud", "risk"
    )
