"""Friendship-graph operators.

The input is an adjacency table ``(user_id, friends array<bigint>)`` that may
be dirty: friendships listed from one end only, self listings, repeated ids
and repeated lines. A friendship (edge) ``{a, b}`` exists only when each end
lists the other; edges are carried as ``(user_a, user_b)`` with
``user_a < user_b``.

Common friends are found by triangle listing rather than by shipping whole
friend lists to every pair: each edge is oriented from its lower-degree end
to its higher-degree end, so a user's out-list never exceeds ``sqrt(2m)``
entries even when the user is a hub, and the wedges of the oriented graph
(at most ``O(m^1.5)`` of them, see Suri and Vassilvitskii, "Counting Triangles
and the Curse of the Last Reducer", WWW 2011) are closed where out-lists meet.
The length of friend lists orients edges as well as degrees do (``sized_edges``).
Every step is a join or aggregation that Spark partitions by
key; nothing collects a user's neighbourhood into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from amity.functions.dates import age_in_year, birth_year
from amity.operators.joins import attach_to_top, salted_join, within_rows
from amity.operators.numbering import dense_ids
from amity.operators.overlap import most_shared
from amity.session import materialize, written


# --------------------------------------------------------------------------
# Listings and edges
# --------------------------------------------------------------------------

def friend_listings(adjacency: DataFrame) -> DataFrame:
    """One row ``(user_id, friend_id)`` per list entry, repeats kept."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def _directed_listings(adjacency: DataFrame) -> DataFrame:
    """Listings keyed by their unordered pair, with the listing direction."""
    listed = friend_listings(adjacency).where(
        F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id")))
    return listed.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        (F.col("user_id") < F.col("friend_id")).cast("int").alias("forward"))


def _pair_directions(adjacency: DataFrame) -> DataFrame:
    """Per listed pair, whether it is listed from ``user_a`` and from ``user_b``.

    One shuffle on the pair key; the partial aggregation removes repeated
    listings and repeated lines before the shuffle.
    """
    return (_directed_listings(adjacency)
            .groupBy("user_a", "user_b")
            .agg(F.max("forward").alias("from_a"), (1 - F.min("forward")).alias("from_b")))


def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """The clean undirected edges ``(user_a, user_b)``, each once."""
    return (_pair_directions(adjacency)
            .where((F.col("from_a") == 1) & (F.col("from_b") == 1))
            .select("user_a", "user_b"))


def sized_edges(adjacency: DataFrame) -> DataFrame:
    """The edges of ``undirected_edges`` with ``size_a`` and ``size_b``, the lengths of both friend lists.

    Each listing brings the length of its list along, so triangles need no joins to find
    out who has more friends. A user has one length in all edges: that of their longest line.
    """
    length = F.size("friends")
    lengths = adjacency.groupBy("user_id").agg(F.min(length).alias("least"), F.max(length).alias("size"))
    if lengths.where("least < size").isEmpty():
        lines = adjacency.withColumn("size", length)
    else:
        lines = adjacency.join(lengths.select("user_id", "size"), "user_id")
    listed = (lines.select("user_id", "size", F.explode("friends").alias("friend_id"))
              .where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id"))))
    forward = F.col("user_id") < F.col("friend_id")
    return (listed.select(F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"),
                          F.when(forward, F.col("size")).alias("from_a"), F.when(~forward, F.col("size")).alias("from_b"))
            .groupBy("user_a", "user_b").agg(F.max("from_a").alias("size_a"), F.max("from_b").alias("size_b"))
            .where(F.col("size_a").isNotNull() & F.col("size_b").isNotNull()))


def asymmetric_edges(adjacency: DataFrame) -> DataFrame:
    """Listings ``(user_id, friend_id)`` whose reverse listing is missing.

    ``friend_has_line`` tells whether the listed friend has a line of its own.
    """
    one_sided = (_pair_directions(adjacency)
                 .where(F.col("from_a") != F.col("from_b"))
                 .select(F.when(F.col("from_a") == 1, F.col("user_a"))
                         .otherwise(F.col("user_b")).alias("user_id"),
                         F.when(F.col("from_a") == 1, F.col("user_b"))
                         .otherwise(F.col("user_a")).alias("friend_id")))
    # written, so that the join shuffles both sides and a much-listed friend can be split
    with_line = materialize(adjacency.select(F.col("user_id").alias("friend_id")).distinct()
                            .withColumn("friend_has_line", F.lit(True)))
    return (one_sided.join(with_line, "friend_id", "left")
            .select("user_id", "friend_id",
                    F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line")))


def edge_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)``: the number of edge partners of each user."""
    ends = edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``(n_friends, n_users)``: how many users have each number of edges."""
    return (edge_degrees(edges).groupBy(F.col("degree").alias("n_friends"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_users")))


def both_directions(edges: DataFrame) -> DataFrame:
    """Each edge twice, as ``(user_id, partner_id)`` and reversed."""
    return edges.select(
        F.explode(F.array(
            F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("partner_id")),
            F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("partner_id")),
        )).alias("e")).select("e.*")


# --------------------------------------------------------------------------
# Triangles and common friends
# --------------------------------------------------------------------------

def _with_degrees(edges: DataFrame) -> DataFrame:
    """``edges`` with the degrees of their ends as ``size_a`` and ``size_b``.

    Degrees are a grouped count (pre-aggregated before its shuffle) joined
    to both ends. They are written first: a join shuffles a table it reads,
    and adaptive execution splits a hub's edges between shuffles, but not
    where the other side comes straight from an aggregation.
    """
    degrees = materialize(edge_degrees(edges))
    size_a = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("size_a"))
    size_b = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("size_b"))
    return edges.join(size_a, "user_a").join(size_b, "user_b")


def _ranked_edges(edges: DataFrame) -> DataFrame:
    """Edges pointed from the lower ``(size, id)`` end: ``(src, dst, dst_size)``.

    Sizes are those of ``sized_edges``, or degrees where ``edges`` have none.
    """
    ranked = edges if "size_a" in edges.columns else _with_degrees(edges)
    a_first = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("user_a") < F.col("user_b")))
    return ranked.select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
        F.greatest("size_a", "size_b").alias("dst_size"))


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Edges pointed from the lower ``(size, id)`` end: ``(src, dst)``."""
    return _ranked_edges(edges).select("src", "dst")


def _short_hash(user: Column) -> Column:
    """Two bytes that stand for a user."""
    return (F.pmod(F.hash(user), F.lit(1 << 16)) - F.lit(1 << 15)).cast("short")


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as ``(apex, user_a, user_b)`` with ``user_a < user_b``.

    ``apex`` is the triangle's lowest-ranked vertex; ``(user_a, user_b)`` is
    the edge opposite to it. Each user's out-list, in order of rank, meets those of
    its members: what follows a member in the list can only be found in the member's own.
    Few wedges are part of a triangle, so they are shuffled as parts of lists, with two bytes for each
    user. Those that seem to close are then looked up in the apex's own list.
    """
    by_rank = F.array_sort(F.collect_list(F.struct("dst_size", "dst")))
    lists = written(_ranked_edges(edges).groupBy(F.col("src").alias("apex"))
                    .agg(F.transform(by_rank, lambda d: d["dst"]).alias("out")))
    after = (lists.withColumn("hashes", F.transform("out", _short_hash))
             .select("apex", "hashes", F.posexplode("out").alias("at", "middle"))
             .where(F.col("at") + 1 < F.size("hashes"))
             .select("apex", "middle", F.expr("slice(hashes, at + 2, size(hashes))").alias("later")))
    met = after.join(lists.select(F.col("apex").alias("middle"), "out"), "middle")
    alike = met.select("apex", "middle", "out", F.explode(
        F.array_intersect("later", F.transform("out", _short_hash))).alias("hash"))
    likely = alike.select("apex", "middle", F.explode(
        F.filter("out", lambda user: _short_hash(user) == F.col("hash"))).alias("last"))
    closed = likely.join(lists, "apex").where(F.array_contains("out", F.col("last")))
    return closed.select("apex", F.least("middle", "last").alias("user_a"), F.greatest("middle", "last").alias("user_b"))


def _triangle_credits(tris: DataFrame) -> DataFrame:
    """``(user_a, user_b, third)``: each triangle credited to its three edges."""
    def credit(a, b, third):
        return F.struct(a.alias("user_a"), b.alias("user_b"), third.alias("third"))

    apex, a, b = F.col("apex"), F.col("user_a"), F.col("user_b")
    return tris.select(F.explode(F.array(
        credit(a, b, apex),
        credit(F.least(apex, a), F.greatest(apex, a), b),
        credit(F.least(apex, b), F.greatest(apex, b), a),
    )).alias("c")).select("c.*")


def common_friend_rows(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, third)`` for every edge and each of its common friends."""
    return _triangle_credits(triangles(edges))


def _with_every_edge(edges: DataFrame) -> DataFrame:
    """Common-friend rows plus one row per edge with a null ``third``.

    Grouping this union keeps edges without common friends (their only row
    has a null ``third``) in the same aggregation, with no join back.
    """
    return common_friend_rows(edges).unionByName(
        edges.select("user_a", "user_b", F.lit(None).cast("bigint").alias("third")))


def mutual_friends(edges: DataFrame) -> DataFrame:
    """Per edge, the ascending array of common friends (empty when none)."""
    return (_with_every_edge(edges).groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("third")).alias("mutual")))


def mutual_friend_counts(edges: DataFrame, keep_zero: bool = True) -> DataFrame:
    """Per edge, the number of common friends."""
    if not keep_zero:
        return (common_friend_rows(edges).groupBy("user_a", "user_b")
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_mutual")))
    return (_with_every_edge(edges).groupBy("user_a", "user_b")
            .agg(F.count("third").cast("bigint").alias("n_mutual")))


def user_triangle_counts(edges: DataFrame) -> DataFrame:
    """Per user with an edge: partner count and triangles through the user.

    Edge ends and triangle corners are counted in one grouped aggregation.
    """
    ends = edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id"),
                        F.lit(1).alias("friend"), F.lit(0).alias("corner"))
    corners = triangles(edges).select(
        F.explode(F.array("apex", "user_a", "user_b")).alias("user_id"),
        F.lit(0).alias("friend"), F.lit(1).alias("corner"))
    return (ends.unionByName(corners).groupBy("user_id")
            .agg(F.sum("friend").cast("bigint").alias("n_friends"),
                 F.sum("corner").cast("bigint").alias("n_triangles")))


def canonical_pairs(edges: DataFrame, order: str = "numeric") -> DataFrame:
    """Name each edge's ends ``user_a``/``user_b`` in numeric or text order.

    ``order='text'`` compares the decimal strings, so (9, 10) becomes
    (10, 9), the order of line-oriented tools that sort ids as text.
    """
    if order == "numeric":
        return edges
    if order != "text":
        raise ValueError("order must be 'numeric' or 'text'")
    swap = F.col("user_a").cast("string") > F.col("user_b").cast("string")
    rest = [c for c in edges.columns if c not in ("user_a", "user_b")]
    return edges.select(F.when(swap, F.col("user_b")).otherwise(F.col("user_a")).alias("user_a"),
                        F.when(swap, F.col("user_a")).otherwise(F.col("user_b")).alias("user_b"),
                        *rest)


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most common friends; ties broken by the pair ids."""
    return counts.orderBy(F.desc("n_mutual"), "user_a", "user_b").limit(k)


# --------------------------------------------------------------------------
# Profiles attached to pairs and common friends
# --------------------------------------------------------------------------

def friend_label(profiles: DataFrame, fields: tuple[str, str] = ("first_name", "city")) -> DataFrame:
    """``(user_id, label)`` with label ``first:city``; a null part is empty text."""
    first, second = fields
    return profiles.select(
        "user_id",
        F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(":"),
                 F.coalesce(F.col(second), F.lit(""))).alias("label"))


def _join_labels(rows: DataFrame, labels: DataFrame, keys: list[str],
                 lookup: str = "broadcast") -> DataFrame:
    """Comma-join the labels of each group's profiled ``third`` ids, by id.

    ``lookup`` is ``broadcast`` (labels within a checked bound), ``salted``
    (many rows, where a hub can be the common friend of many pairs) or
    ``plain`` (few rows, each id once).
    """
    labels = labels.withColumnRenamed("user_id", "third")
    if lookup == "broadcast":
        labelled = rows.join(F.broadcast(labels), "third")
    elif lookup == "salted":
        labelled = salted_join(rows, labels, "third")
    else:
        labelled = rows.join(labels, "third")
    ordered = F.array_sort(F.collect_list(F.struct("third", "label")))
    return (labelled.groupBy(*keys)
            .agg(F.array_join(F.transform(ordered, lambda s: s["label"]), ",").alias("details")))


def mutual_friend_details(edges: DataFrame, profiles: DataFrame,
                          fields: tuple[str, str] = ("first_name", "city"),
                          max_lookup_rows: int = 1_000_000) -> DataFrame:
    """Per edge, ``first:city`` of each profiled common friend, in id order.

    Profiles are a lookup side: broadcast when at most ``max_lookup_rows``
    rows, else joined by a shuffle with hot friend ids salted. Edges left
    with no profiled common friend give no row.
    """
    labels = friend_label(profiles, fields)
    lookup = "broadcast" if within_rows(labels, max_lookup_rows) else "salted"
    return _join_labels(common_friend_rows(edges), labels, ["user_a", "user_b"], lookup)


def pair_mutual_details(adjacency: DataFrame, profiles: DataFrame, a: int, b: int,
                        fields: tuple[str, str] = ("first_name", "city")) -> DataFrame:
    """Profiled common friends of two users who need not be friends.

    Only the lines of ``a`` and ``b`` and the lines that list either of them
    are read into the edge computation, which is all the edges incident to
    ``a`` or ``b`` depend on.
    """
    if a == b:
        raise ValueError("the two users must differ")
    ids = F.array(F.lit(a).cast("bigint"), F.lit(b).cast("bigint"))
    near = adjacency.where(F.col("user_id").isin(a, b) | F.arrays_overlap("friends", ids))
    incident = (undirected_edges(near)
                .where(F.col("user_a").isin(a, b) | F.col("user_b").isin(a, b)))
    ends = both_directions(incident).where(F.col("user_id").isin(a, b))
    common = (ends.groupBy(F.col("partner_id").alias("third"))
              .agg(F.countDistinct("user_id").alias("n_ends"))
              .where(F.col("n_ends") == 2)
              .select("third",
                      F.lit(min(a, b)).cast("bigint").alias("user_a"),
                      F.lit(max(a, b)).cast("bigint").alias("user_b")))
    return _join_labels(common, friend_label(profiles, fields), ["user_a", "user_b"], "plain")


def _profile_parts(profiles: DataFrame, prefix: str, key: str) -> DataFrame:
    return profiles.select(F.col("user_id").alias(key),
                           F.col("first_name").alias(f"{prefix}_first"),
                           F.col("last_name").alias(f"{prefix}_last"),
                           F.col("street").alias(f"{prefix}_street"))


_PAIR_PROFILE_COLUMNS = ["n_mutual", "user_a", "a_first", "a_last", "a_street",
                         "user_b", "b_first", "b_last", "b_street"]


def _with_pair_profiles(top: DataFrame, profiles: DataFrame) -> DataFrame:
    enriched = attach_to_top(top, _profile_parts(profiles, "a", "user_a"), "user_a")
    enriched = attach_to_top(enriched, _profile_parts(profiles, "b", "user_b"), "user_b")
    return enriched.select(*_PAIR_PROFILE_COLUMNS).orderBy(
        F.desc("n_mutual"), "user_a", "user_b")


def top_pairs_with_profiles(counts: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pairs among those whose two users both have a profile.

    Pairs are filtered by semi-joins on the profile ids, cut to ``k`` rows,
    and only then joined with the (wide) profile columns.
    """
    ids = profiles.select("user_id")
    both = (counts.join(ids.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi")
            .join(ids.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi"))
    return _with_pair_profiles(top_pairs(both, k), profiles)


def top_pairs_then_profiles(counts: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pairs first, then profiles; pairs lacking one drop out."""
    return _with_pair_profiles(top_pairs(counts, k), profiles)


# --------------------------------------------------------------------------
# Ages
# --------------------------------------------------------------------------

def profile_ages(profiles: DataFrame, as_of_year: int = 2018) -> DataFrame:
    """``(user_id, birth_year, age)`` of every profile."""
    return profiles.select("user_id", birth_year("dob").alias("birth_year"),
                           age_in_year("dob", as_of_year).alias("age"))


def youngest_friend_age(adjacency: DataFrame, profiles: DataFrame, as_of_year: int = 2018,
                        max_lookup_rows: int = 2_000_000,
                        missing_age: int | None = None) -> DataFrame:
    """Per user with a listed friend, the smallest known friend age.

    Lists are used as given: one-sided and self listings count. A user
    with no known friend age gets null, or ``missing_age`` when given (a
    sentinel such as 10000 ranks such users first in the top list). Ages
    are broadcast when within ``max_lookup_rows``; beyond it a friend listed
    by a large share of users (a hub) is salted across tasks.
    """
    ages = profiles.select(F.col("user_id").alias("friend_id"),
                           age_in_year("dob", as_of_year).alias("age"))
    youngest = F.min("age")
    if missing_age is not None:
        youngest = F.coalesce(youngest, F.lit(missing_age))
    listings = friend_listings(adjacency)
    if within_rows(ages, max_lookup_rows):
        joined = listings.join(F.broadcast(ages), "friend_id", "left")
    else:
        joined = salted_join(listings, ages, "friend_id", "left")
    return joined.groupBy("user_id").agg(youngest.cast("int").alias("min_age"))


def top_youngest_friend_age(min_ages: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Users whose youngest friend is oldest, with their own address."""
    known = (min_ages.where(F.col("min_age").isNotNull())
             .join(profiles.select("user_id"), "user_id", "left_semi"))
    top = known.orderBy(F.desc("min_age"), "user_id").limit(k)
    address = profiles.select("user_id", "street", "city", "state")
    return (attach_to_top(top, address, "user_id")
            .select("user_id", "street", "city", "state", "min_age")
            .orderBy(F.desc("min_age"), "user_id"))


# --------------------------------------------------------------------------
# Suggestions
# --------------------------------------------------------------------------

def two_path_pairs(edges: DataFrame, block_size: int = 1024) -> DataFrame:
    """``(middle, block_u, block_v, u, v)`` for every two-path ``u - middle - v``, ``u < v``.

    A middle user's partners are hashed into ``ceil(degree / block_size)``
    blocks; each partner row is repeated once per block of the other side,
    and the self-join is keyed by ``(middle, block_u, block_v)``, so one join
    key never pairs more than about ``block_size^2`` partners.
    """
    both = both_directions(edges).select(F.col("user_id").alias("middle"), "partner_id")
    blocks = materialize(edge_degrees(edges)).select(
        F.col("user_id").alias("middle"),
        F.greatest(F.lit(1), F.ceil(F.col("degree") / F.lit(block_size))).cast("int")
        .alias("n_blocks"))
    blocked = both.join(blocks, "middle")
    block = F.pmod(F.xxhash64("partner_id"), F.col("n_blocks")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    left = blocked.select("middle", F.col("partner_id").alias("u"),
                          block.alias("block_u"), every_block.alias("block_v"))
    right = blocked.select("middle", F.col("partner_id").alias("v"),
                           every_block.alias("block_u"), block.alias("block_v"))
    return (left.join(right, ["middle", "block_u", "block_v"])
            .where(F.col("u") < F.col("v")))


def friend_suggestions(edges: DataFrame, k: int = 10, block_size: int = 4096) -> DataFrame:
    """Per user, the ``k`` non-friends sharing most friends with them.

    Every two-path counts, and there are as many as the squares of all friend counts
    together. They are counted in memory, block by block (``overlap.most_shared``); only the edges
    and the best ``k`` per user are shuffled. Users are numbered in the order of their ids first.
    """
    numbers = dense_ids(edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id")), "user_id", in_order=True)

    def named(rows: DataFrame, number: str, name: str) -> DataFrame:
        ids = numbers.select(F.col("_index").alias(number), F.col("user_id").alias(name))
        return rows.join(ids, number if number in rows.columns else name)

    numbered = written(named(named(edges, "_a", "user_a"), "_b", "user_b").select("_a", "_b"))
    links = numbered.select(F.col("_a").alias("id"), F.col("_b").alias("via")).unionAll(numbered.select("_b", "_a"))
    best = most_shared(links, k, apart=True, block_size=block_size)
    return named(named(best, "id", "user_id"), "match", "suggested_id").select(
        "user_id", "suggested_id", F.col("n_shared").cast("bigint").alias("n_mutual"), F.col("rank").cast("int"))


# --------------------------------------------------------------------------
# Input quality
# --------------------------------------------------------------------------

def friend_list_quality(adjacency: DataFrame) -> DataFrame:
    """One-row summary of repeats, self loops, one-sided and dangling listings.

    Figures that need only the lines come from one aggregate pass; the
    others (distinct lines, per-user emptiness, one-sided and dangling
    listings) each need their own shuffle; one-sided listings and edges come
    from one. All are combined as scalar subqueries, so every one of them runs
    distributed.
    """
    lines = adjacency.select("user_id", "friends")
    per_line = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct(F.when(F.array_contains("friends", F.col("user_id")), F.col("user_id")))
        .alias("n_self_loops"),
        F.coalesce(F.sum(F.size("friends") - F.size(F.array_distinct("friends"))), F.lit(0))
        .alias("n_repeated_ids"))
    n_distinct_lines = lines.distinct().select(F.count(F.lit(1)))
    n_empty = (lines.groupBy("user_id").agg(F.max(F.size("friends")).alias("m"))
               .where(F.col("m") <= 0).select(F.count(F.lit(1))))
    mutual = F.col("from_a") == F.col("from_b")
    pairs = _pair_directions(adjacency).agg(F.struct(
        F.count_if(~mutual).alias("one_sided"), F.count_if(mutual).alias("edges"))).scalar()
    have_line = lines.select(F.col("user_id").alias("friend_id"))
    n_dangling = (friend_listings(lines).where(F.col("friend_id").isNotNull()).distinct()
                  .join(have_line, "friend_id", "left_anti").select(F.count(F.lit(1))))
    summary = per_line.select(
        "n_lines", "n_users",
        (F.col("n_lines") - n_distinct_lines.scalar()).alias("n_repeated_lines"),
        n_empty.scalar().alias("n_empty_users"), "n_self_loops", "n_repeated_ids",
        pairs["one_sided"].alias("n_one_sided"), n_dangling.scalar().alias("n_dangling"),
        pairs["edges"].alias("n_edges"))
    return summary.select(*[F.col(c).cast("bigint").alias(c) for c in summary.columns])
