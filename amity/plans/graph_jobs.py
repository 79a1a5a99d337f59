"""Friendship-graph jobs over ``friend_lists`` and ``user_profiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity import tables
from amity.operators import graph, networks
from amity.session import materialize, written


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "friend_lists").select("user_id", "friends")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "user_profiles")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge set, written once to the shared folder.

    Triangle listing, degrees and the final joins all read the edges; the
    written copy keeps them from re-running the listing shuffle per branch.
    """
    return materialize(graph.undirected_edges(_adjacency(spark, data_dir)))


def _sized_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge set for triangle listing, written once, with the length of both friend lists."""
    return written(graph.sized_edges(_adjacency(spark, data_dir)))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean undirected friendship edges, each once, smaller id first."""
    return graph.undirected_edges(_adjacency(spark, data_dir))


def asymmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships listed from one side only."""
    return graph.asymmetric_edges(_adjacency(spark, data_dir))


def friend_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary of the adjacency input."""
    return graph.friend_list_quality(_adjacency(spark, data_dir))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common friends of every pair of friends, as an ascending id array."""
    return graph.mutual_friends(_sized_edges(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of common friends of every pair of friends, zero included."""
    return graph.mutual_friend_counts(_sized_edges(spark, data_dir))


def mutual_friend_counts_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-friend counts of the pairs with at least one common friend."""
    return graph.mutual_friend_counts(_sized_edges(spark, data_dir), keep_zero=False)


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs of friends with most friends in common."""
    return graph.top_pairs(graph.mutual_friend_counts(_sized_edges(spark, data_dir)), k)


def mutual_friend_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of friends, ``first_name:city`` of each profiled common friend."""
    return graph.mutual_friend_details(_sized_edges(spark, data_dir), _profiles(spark, data_dir))


def pair_mutual_details(spark: SparkSession, data_dir: str, a: int | None = None,
                        b: int | None = None) -> DataFrame:
    """Profiled common friends of users ``a`` and ``b``.

    Without explicit ids the job reports on the two users with the most
    friendship edges (the first in id order on ties).
    """
    adjacency = _adjacency(spark, data_dir)
    if a is None or b is None:
        a, b = default_detail_pair(spark, data_dir)
    return graph.pair_mutual_details(adjacency, _profiles(spark, data_dir), a, b)


def default_detail_pair(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """The two users with the most friendship edges."""
    top = (graph.edge_degrees(graph.undirected_edges(_adjacency(spark, data_dir)))
           .orderBy(F.desc("degree"), "user_id").limit(2).collect())
    if len(top) < 2:
        raise ValueError("the graph has fewer than two users with friends")
    return int(top[0]["user_id"]), int(top[1]["user_id"])


def youngest_friend_age(spark: SparkSession, data_dir: str, as_of_year: int = 2018) -> DataFrame:
    """Age of each user's youngest listed friend."""
    return graph.youngest_friend_age(_adjacency(spark, data_dir), _profiles(spark, data_dir),
                                     as_of_year)


def top_youngest_friend_age(spark: SparkSession, data_dir: str, k: int = 10,
                            as_of_year: int = 2018) -> DataFrame:
    """Users whose youngest friend is oldest, with their own address."""
    profiles = _profiles(spark, data_dir)
    min_ages = graph.youngest_friend_age(_adjacency(spark, data_dir), profiles, as_of_year)
    return graph.top_youngest_friend_age(min_ages, profiles, k)


def top_pairs_with_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top pairs among profiled users, with names and streets."""
    counts = graph.mutual_friend_counts(_sized_edges(spark, data_dir))
    return graph.top_pairs_with_profiles(counts, _profiles(spark, data_dir), k)


def top_pairs_then_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top pairs first, then names and streets; pairs lacking a profile drop out."""
    counts = graph.mutual_friend_counts(_sized_edges(spark, data_dir))
    return graph.top_pairs_then_profiles(counts, _profiles(spark, data_dir), k)


def profile_ages(spark: SparkSession, data_dir: str, as_of_year: int = 2018) -> DataFrame:
    """Birth year and age of every profile."""
    return graph.profile_ages(_profiles(spark, data_dir), as_of_year)


def user_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of friends and of friendships among those friends."""
    return graph.user_triangle_counts(_sized_edges(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, the ``k`` best-connected non-friends."""
    return graph.friend_suggestions(_edges(spark, data_dir), k)


def friend_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per friend count: the shape of the degree tail.

    Read before the pair jobs to see how heavy the hubs are (the cost of
    suggestions grows with the sum of squared friend counts).
    """
    return graph.degree_distribution(graph.undirected_edges(_adjacency(spark, data_dir)))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users are connected through any chain of friendships."""
    return networks.friend_components(_edges(spark, data_dir), _adjacency(spark, data_dir))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups of users are more closely befriended among themselves than with the rest."""
    return networks.user_communities(_edges(spark, data_dir), _adjacency(spark, data_dir))


def influence_scores(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How central each user is, friends of central users counting for more."""
    return networks.influence_scores(_edges(spark, data_dir), _adjacency(spark, data_dir), damping)


def friend_distances(spark: SparkSession, data_dir: str, sources: list[int] | None = None) -> DataFrame:
    """Friendships between each source and everyone they are connected to.

    Without explicit ids the sources are the three users with the most friendship edges.
    """
    edges = _edges(spark, data_dir)
    if sources is None:
        top = graph.edge_degrees(edges).orderBy(F.desc("degree"), "user_id").limit(3)
        sources = [row["user_id"] for row in top.collect()]
    return networks.friend_distances(edges, _adjacency(spark, data_dir).select("user_id"), sources)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in the tightly knit core of the graph."""
    return networks.core_numbers(_edges(spark, data_dir), _adjacency(spark, data_dir))
