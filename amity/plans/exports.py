"""Jobs that write their results where other systems pick them up.

Each ``export_*`` function runs the job of the same name and writes its
output in the layout downstream readers expect (tab-separated text, CSV with
a header, one folder per cluster, a reusable Parquet table).
"""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F

from amity.operators import graph, ml, reviews, words
from amity.session import materialize
from amity.plans import graph_jobs, ml_jobs, review_jobs, text_jobs
from amity.sources import lines, sinks
from amity import tables


def _pair_key():
    return F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))


def export_friend_pairs(spark: SparkSession, data_dir: str, out: str) -> None:
    """Edges as a Parquet table other jobs can reuse."""
    sinks.write_table(graph_jobs.friend_pairs(spark, data_dir), out)


def export_mutual_friends(spark: SparkSession, data_dir: str, out: str) -> None:
    """``user_a,user_b<TAB>id,id,...`` per pair of friends."""
    df = graph_jobs.mutual_friends(spark, data_dir)
    sinks.write_key_value(df, _pair_key(), F.array_join(F.col("mutual").cast("array<string>"),
                                                        ","), out)


def export_mutual_friend_counts_nonzero(spark: SparkSession, data_dir: str, out: str) -> None:
    """CSV with a header line."""
    sinks.write_csv(graph_jobs.mutual_friend_counts_nonzero(spark, data_dir), out)


def export_top_mutual_pairs(spark: SparkSession, data_dir: str, out: str, k: int = 10) -> None:
    """``user_a,user_b<TAB>n_mutual`` in rank order."""
    df = graph_jobs.top_mutual_pairs(spark, data_dir, k)
    sinks.write_key_value(df, _pair_key(), F.col("n_mutual"), out,
                          sort=[F.desc("n_mutual"), F.col("user_a"), F.col("user_b")])


def export_mutual_friend_details(spark: SparkSession, data_dir: str, out: str) -> None:
    """``user_a,user_b<TAB>details`` per pair of friends."""
    df = graph_jobs.mutual_friend_details(spark, data_dir)
    sinks.write_key_value(df, _pair_key(), F.col("details"), out)


def export_pair_mutual_details(spark: SparkSession, data_dir: str, out: str,
                               a: int, b: int) -> None:
    """``user_a,user_b<TAB>details`` for the two given users."""
    df = graph_jobs.pair_mutual_details(spark, data_dir, a, b)
    sinks.write_key_value(df, _pair_key(), F.col("details"), out)


def export_youngest_friend_age(spark: SparkSession, data_dir: str, out: str) -> None:
    """``user<TAB>age`` ordered by user id."""
    df = graph_jobs.youngest_friend_age(spark, data_dir)
    sinks.write_key_value(df, F.col("user_id"), F.col("min_age"), out, sort=[F.col("user_id")])


def export_top_youngest_friend_age(spark: SparkSession, data_dir: str, out: str,
                                   k: int = 10) -> None:
    """``user<TAB>street,city,state,age`` in rank order."""
    df = graph_jobs.top_youngest_friend_age(spark, data_dir, k)
    value = F.concat_ws(",", F.coalesce("street", F.lit("")), F.coalesce("city", F.lit("")),
                        F.coalesce("state", F.lit("")), F.col("min_age").cast("string"))
    sinks.write_key_value(df, F.col("user_id"), value, out,
                          sort=[F.desc("min_age"), F.col("user_id")])


def export_top_pairs_with_profiles(spark: SparkSession, data_dir: str, out: str,
                                   k: int = 10) -> None:
    """CSV with a header line."""
    sinks.write_csv(graph_jobs.top_pairs_with_profiles(spark, data_dir, k), out, single_file=True)


def export_ratings_in_place(spark: SparkSession, data_dir: str, out: str,
                            place: str = "Stanford, CA") -> None:
    """One text file of ``user_id<TAB>stars`` lines."""
    df = review_jobs.ratings_in_place(spark, data_dir, place)
    sinks.write_single_file(df, out, F.concat_ws("\t", "user_id", F.col("stars").cast("string")))


def export_top_rated_businesses(spark: SparkSession, data_dir: str, out: str,
                                k: int = 10) -> None:
    """CSV with a header line."""
    sinks.write_csv(review_jobs.top_rated_businesses(spark, data_dir, k), out, single_file=True)


def export_orphan_reviews(spark: SparkSession, data_dir: str, out: str) -> None:
    """Reviews of unknown businesses into a quarantine folder."""
    sinks.write_table(review_jobs.orphan_reviews(spark, data_dir), out)


def export_word_count(spark: SparkSession, data_dir: str, out: str) -> None:
    """``word<TAB>count`` lines sorted by word."""
    df = text_jobs.word_count(spark, data_dir)
    sinks.write_key_value(df, F.col("word"), F.col("n"), out, sort=[F.col("word")])


def export_top_n_with_ties(spark: SparkSession, scores_path: str, out: str, n: int = 5) -> None:
    """Read ``key<TAB>score`` lines; write the top ``n`` with ties, highest first."""
    scores = lines.read_scores(spark, scores_path)
    top = words.top_n_with_ties(scores, n, key="key", score="score")
    sinks.write_key_value(top, F.col("key"), F.col("score"), out,
                          sort=[F.desc("score"), F.col("key")])


def export_classifier_comparison(spark: SparkSession, data_dir: str, out: str) -> None:
    """A small text result: ``model<TAB>accuracy`` lines."""
    df = ml_jobs.classifier_comparison(spark, data_dir)
    sinks.write_single_file(df, out, F.concat_ws("\t", "model", F.col("accuracy").cast("string")))


def export_cluster_examples(spark: SparkSession, data_dir: str, out: str, k: int = 10,
                            per_cluster: int = 5, seed: int = 1, model_path: str | None = None
                            ) -> None:
    """One folder of ``item_id<TAB>title<TAB>genres`` lines per cluster.

    With ``model_path`` the fitted k-means model is saved for later assignment.
    """
    items = tables.load(spark, data_dir, "item_vectors")
    model = ml.kmeans_fit(items, k=k, seed=seed)
    if model_path:
        model.write().save(model_path)
    examples = ml.cluster_examples(ml.kmeans_assign(model, items),
                                   tables.load(spark, data_dir, "movie_catalog"), per_cluster)
    line = F.concat_ws("\t", F.col("item_id").cast("string"), "title", "genres")
    sinks.write_partitioned(examples, out, "cluster", line)


# ------------------------------------------------------- jobs over text inputs

def export_text_word_count(spark: SparkSession, text_dir: str, out: str) -> None:
    """Word counts of a folder of text files, as ``word<TAB>count`` sorted by word."""
    counts = words.word_count(lines.read_lines(spark, text_dir), line_col="value")
    sinks.write_key_value(counts, F.col("word"), F.col("n"), out, sort=[F.col("word")])


def export_mutual_friends_from_lines(spark: SparkSession, lines_path: str, out: str) -> None:
    """Mutual friends from adjacency text lines (id, tab, comma-separated ids)."""
    adjacency = lines.read_adjacency(spark, lines_path)
    df = graph.mutual_friends(materialize(graph.undirected_edges(adjacency)))
    sinks.write_key_value(df, _pair_key(), F.array_join(F.col("mutual").cast("array<string>"),
                                                        ","), out)


def export_adjacency_table(spark: SparkSession, lines_path: str, out: str) -> int:
    """Parse adjacency text lines into a Parquet table; return the failed-line count.

    The count (lines whose user id or a friend id is not an integer) is also
    written next to the table as ``<out>_failures``.
    """
    raw = lines.read_lines(spark, lines_path)
    sinks.write_table(lines.parse_adjacency(raw), out)
    failures = lines.adjacency_parse_failures(raw)
    sinks.write_single_file(failures, f"{out}_failures", F.col("n_failed").cast("string"))
    return int(spark.read.text(f"{out}_failures").first()[0])


def export_ratings_in_place_from_lines(spark: SparkSession, business_path: str,
                                       review_path: str, out: str,
                                       place: str = "Stanford, CA") -> None:
    """Ratings in a place from ``::``-separated business and review files, as one text file."""
    businesses = lines.read_double_colon(spark, business_path, lines.BUSINESS_SCHEMA)
    reviews_df = lines.read_double_colon(spark, review_path, lines.REVIEW_SCHEMA)
    df = reviews.ratings_in_place(reviews_df, businesses, place)
    sinks.write_single_file(df, out, F.concat_ws("\t", "user_id", F.col("stars").cast("string")))


def export_kmeans_model(spark: SparkSession, data_dir: str, out: str, k: int = 10,
                        seed: int = 1) -> None:
    """Fit k-means on the item vectors and save the model for later assignment."""
    model = ml.kmeans_fit(tables.load(spark, data_dir, "item_vectors"), k=k, seed=seed)
    model.write().save(out)
