"""Measures of a friendship graph that take several passes over its edges.

Each works on the edges ``(user_a, user_b)`` of ``graph.undirected_edges`` and keeps
one small row per user between passes. That table is written below the shared folder
after each pass, so a pass never repeats those before it, and a hub's edges, read
from a table, can be split across tasks.
Measures whose every pass needs all edges keep those in blocks (``graph_blocks``) instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from amity.operators.graph import both_directions
from amity.operators.graph_blocks import Block, GraphBlocks, Update
from amity.operators.joins import salted_join
from amity.session import scratch_path, written


def _moved_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Links ``(high, low)`` moved to the least neighbour, from larger or from smaller users."""
    near = links.select(F.col("high").alias("hub"), F.col("low").alias("end"))
    if upward:
        near = near.unionAll(links.select(F.col("low").alias("hub"), F.col("high").alias("end")))
    least = written(near.groupBy("hub").agg(F.least(F.min("end"), F.col("hub")).alias("low")))
    moved = near.join(least, "hub").select("hub", F.col("end").alias("high"), "low")
    if upward:
        moved = moved.where(F.col("high") > F.col("hub"))
    else:
        moved = moved.unionByName(least.select("hub", F.col("hub").alias("high"), "low"))
    return written(moved.where("high <> low").select("high", "low").distinct())


def friend_components(edges: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, component_id, n_members)``: who is connected through any chain of edges.

    ``component_id`` is the smallest user of the component; users without edges are
    alone. Links are moved to ever smaller neighbours until each component is a star,
    which takes a number of passes that grows with the logarithm of the longest chain.
    """
    links = written(edges.select(F.col("user_b").alias("high"), F.col("user_a").alias("low")))
    while True:
        several = links.groupBy("high").count().where("count > 1")
        onward = links.join(links.select(F.col("high").alias("low")), "low", "left_semi")
        if several.isEmpty() and onward.isEmpty():
            break
        links = _moved_to_least(_moved_to_least(links, upward=True), upward=False)
    roots = links.select(F.col("high").alias("user_id"), F.col("low").alias("root"))
    member = written(users.select("user_id").distinct().join(roots, "user_id", "left")
                     .select("user_id", F.coalesce("root", "user_id").alias("component_id")))
    sizes = member.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_members"))
    return salted_join(member, sizes, "component_id").select("user_id", "component_id", "n_members")


def influence_scores(edges: DataFrame, users: DataFrame, damping: float = 0.85,
                     tolerance: float = 2e-7) -> DataFrame:
    """``(user_id, score)``: PageRank, where every user passes their score on to their friends.

    Up to a common factor, the scores solve ``t(u) = 1 + damping * sum(t(v) / degree(v))``
    over the friends ``v``, and users without friends have 1. If the two sides differ by at
    most ``tolerance`` everywhere, every ``t`` is within ``tolerance`` of the solution,
    relative to its size; that ends the passes. Each pass also uses the one before it (Chebyshev's
    acceleration), which makes them about four times fewer.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")

    def start(block: Block) -> tuple[np.ndarray, np.ndarray]:
        ones = np.ones(len(block.users))
        return np.concatenate([ones, np.zeros(len(ones))]), damping / block.degrees

    def passed_on(weight: float) -> Update:
        def update(block: Block, kept: np.ndarray, received: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            now, before = np.split(kept, 2)
            following = 1 + np.add.reduceat(received[block.friends], block.first)
            later = weight * (following - before) + before
            return np.concatenate([later, now]), damping * later / block.degrees, np.abs(following - now).max()
        return update

    blocks = GraphBlocks(edges)
    try:
        mail, weight = blocks.begin(start), 1.0
        while True:
            mail = blocks.advance(mail, passed_on(weight), np.float64)
            off = mail.agg(F.max("change")).first()[0]
            if off is None or off <= tolerance:
                break
            weight = 1 / (1 - damping ** 2 / 2) if weight == 1.0 else 1 / (1 - damping ** 2 * weight / 4)
        scores = blocks.kept(mail, np.float64, "t", part=1)  # those that the last pass found to be right
    finally:
        blocks.close()
    whole = written(users.select("user_id").distinct().join(scores, "user_id", "left")
                    .select("user_id", F.coalesce("t", F.lit(1.0)).alias("t")))
    total = whole.agg(F.sum("t")).first()[0]
    return whole.select("user_id", (F.col("t") / F.lit(total or 1.0)).alias("score"))


def friend_distances(edges: DataFrame, users: DataFrame, sources: list[int]) -> DataFrame:
    """``(source_id, user_id, distance)``: edges of the shortest chain from each source.

    All sources advance together, one edge per pass. A friend of someone at some distance
    is at most one edge nearer or farther, so new users are told from known ones by the
    last two distances alone. Users that no chain reaches give no row.
    """
    links = written(both_directions(edges))
    spark = edges.sparkSession
    folder = scratch_path(spark, "distances")

    def reached(rows: DataFrame, distance: int) -> DataFrame:
        path = f"{folder}/distance={distance}"
        rows.write.parquet(path)
        return spark.read.schema("source_id bigint, user_id bigint").parquet(path)

    last = reached(users.where(F.col("user_id").isin([int(s) for s in sources])).distinct()
                   .select(F.col("user_id").alias("source_id"), "user_id"), 0)
    known, distance = last, 0
    while not last.isEmpty():
        distance += 1
        near = (last.join(links, "user_id").select("source_id", F.col("partner_id").alias("user_id")).distinct()
                .join(known, ["source_id", "user_id"], "left_anti"))
        now = reached(near, distance)
        last, known = now, last.unionByName(now)
    return (spark.read.schema("source_id bigint, user_id bigint, distance int").parquet(folder)
            .select("source_id", "user_id", "distance"))


def _most_at_least(block: Block, values: np.ndarray, received: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Per user, the largest h up to their value such that h friends have a value of at least h.

    Users of one block follow each other's changes at once, until only news from other blocks can matter.
    """
    values, received, degrees, n_falls = values.copy(), received.copy(), block.degrees, 0
    while True:
        near, most = received[block.friends], np.repeat(values, degrees)
        falls = np.add.reduceat((near >= most).astype(np.int32), block.first) < values
        if not falls.any():
            return values, values, n_falls
        chosen = np.repeat(falls, degrees)
        sizes = degrees[falls]
        first = np.cumsum(sizes) - sizes
        near = np.minimum(near, most)[chosen]
        near = near[np.lexsort((-near, np.repeat(np.arange(len(sizes)), sizes)))]
        so_far = np.arange(1, len(near) + 1) - np.repeat(first, sizes)
        values[falls] = np.maximum.reduceat(np.minimum(near, so_far), first)
        block.take_own(received, values)
        n_falls += len(sizes)


def core_numbers(edges: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, core)``: the largest k such that the user is among people with k friends each among them.

    Every user starts with their number of friends and takes, pass by pass, the largest h
    for which h friends have at least h (Lü et al., "The H-index of a network node and its
    relation to degree and coreness", 2016), until nothing changes.
    """
    blocks = GraphBlocks(edges)
    try:
        mail = blocks.begin(lambda block: (block.degrees.astype(np.int32),) * 2)
        while True:
            mail = blocks.advance(mail, _most_at_least, np.int32)
            if not mail.agg(F.sum("change")).first()[0]:
                break
        cores = blocks.kept(mail, np.int32, "value")
    finally:
        blocks.close()
    return (users.select("user_id").distinct().join(cores, "user_id", "left")
            .select("user_id", F.coalesce("value", F.lit(0)).cast("int").alias("core")))


#: A level of ``user_communities`` ends when fewer than this share of its nodes move, or after so many passes.
SETTLED_SHARE, MOST_PASSES = 0.01, 20


def _settled(links: DataFrame) -> DataFrame:
    """``(node, home)``: every node beside those neighbours with whom modularity is highest.

    In each pass a random half of the nodes move, so that neighbours seldom swap places.
    """
    state = written(links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("home", F.col("node")))
    n_nodes, whole = state.agg(F.count(F.lit(1)), F.sum("degree")).first()
    between = links.where("node <> friend")
    for number in range(MOST_PASSES):
        turn = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0
        homes = state.select(F.col("node").alias("friend"), "home")
        ties = (between.where(turn).join(homes, "friend").select("node", "home", "weight")
                .unionByName(state.where(turn).select("node", "home", F.lit(0).cast("long").alias("weight")))
                .groupBy("node", "home").agg(F.sum("weight").alias("weight")))
        sizes = state.groupBy("home").agg(F.sum("degree").alias("size"))
        own = state.select("node", "degree", F.col("home").alias("own"))
        stays = F.col("home") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("weight") - F.col("degree") * others / F.lit(float(whole))
        best = (ties.join(sizes, "home").join(own, "node").groupBy("node")
                .agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "home")).alias("best")))
        state = written(state.join(best, "node", "left").select(
            "node", "degree", F.coalesce("best.home", "home").alias("home"),
            F.coalesce(~F.col("best.stays"), F.lit(False)).alias("moved")))
        n_moved = state.where("moved").count()
        state = state.drop("moved")
        if n_moved < SETTLED_SHARE * n_nodes:
            break
    return state.select("node", "home")


def user_communities(edges: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, community_id, n_members)``: groups more closely befriended inside than with the rest.

    The Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008):
    users join the neighbours with whom modularity is highest, each group then becomes
    one node, and so on until no groups join. Parts of a group without a chain of edges between them
    become groups of their own, which only raises modularity. Users without edges are alone, and
    ``community_id`` is the smallest user of the group.
    """
    links = written(both_directions(edges).select(
        F.col("user_id").alias("node"), F.col("partner_id").alias("friend"), F.lit(1).cast("long").alias("weight")))
    member = written(links.select(F.col("node").alias("user_id"), "node").distinct())
    while not links.isEmpty():
        homes = _settled(links)
        n_nodes, n_homes = homes.agg(F.count(F.lit(1)), F.count_distinct("home")).first()
        if n_homes == n_nodes:
            break
        member = written(member.join(homes, "node").select("user_id", F.col("home").alias("node")))
        links = written(links.join(homes, "node").select(F.col("home").alias("from"), F.col("friend").alias("node"), "weight")
                        .join(homes, "node").groupBy(F.col("from").alias("node"), F.col("home").alias("friend"))
                        .agg(F.sum("weight").alias("weight")))
    first = member.select(F.col("user_id").alias("user_a"), F.col("node").alias("group_a"))
    second = member.select(F.col("user_id").alias("user_b"), F.col("node").alias("group_b"))
    inside = edges.join(first, "user_a").join(second, "user_b").where("group_a = group_b")
    return (friend_components(inside.select("user_a", "user_b"), users)
            .withColumnRenamed("component_id", "community_id"))
