"""Parsers of headerless, unquoted text-line formats.

Each ``parse_*`` function takes a DataFrame of lines (column ``value``, as
``spark.read.text`` gives it) and types the fields with built-in splits and
``try_cast``, so a malformed field becomes null instead of failing the job;
``read_*`` functions read one file or every file of a folder. Fields are
split on a literal separator with no quoting or escaping, and an empty field
is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file or of every file in a folder: ``value``."""
    return spark.read.text(path)


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when missing or empty."""
    value = F.get(parts, i)
    return F.when(value != "", value)


def _regex_literal(separator: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in separator)


# ----------------------------------------------------------------- adjacency

def parse_adjacency(lines: DataFrame) -> DataFrame:
    """``user<TAB>id,id,...`` into ``(user_id, friends)``.

    List order and repeats are kept; a line without a tab, or with nothing
    after it, has an empty list.
    """
    parts = F.split(F.col("value"), "\t", 2)
    rest = F.get(parts, 1)
    friends = F.when(rest.isNull() | (rest == ""), F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(rest, ",", -1), lambda x: F.trim(x).try_cast("bigint")))
    return lines.select(F.trim(F.get(parts, 0)).try_cast("bigint").alias("user_id"),
                        friends.alias("friends"))


def adjacency_parse_failures(lines: DataFrame) -> DataFrame:
    """One row ``n_failed``: lines whose user id or a friend id is not an integer."""
    parsed = parse_adjacency(lines)
    bad = (F.col("user_id").isNull()
           | F.exists("friends", lambda x: x.isNull()))
    return parsed.agg(F.count(F.when(bad, 1)).cast("bigint").alias("n_failed"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency lines from one file or a folder of files."""
    return parse_adjacency(read_lines(spark, path))


# ------------------------------------------------------------------ profiles

PROFILE_FIELDS = ["user_id", "first_name", "last_name", "street", "city", "state",
                  "zip_code", "country", "username", "dob"]


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Ten comma-separated fields; ``user_id`` an integer, the rest text."""
    parts = F.split(F.col("value"), ",", -1)
    cols = [_field(parts, i).alias(name) for i, name in enumerate(PROFILE_FIELDS)]
    cols[0] = F.trim(F.get(parts, 0)).try_cast("bigint").alias("user_id")
    return lines.select(*cols)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile lines from one file or a folder of files."""
    return parse_profiles(read_lines(spark, path))


# --------------------------------------------------------- '::'-separated rows

REVIEW_SCHEMA = [("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
                 ("stars", "double")]
BUSINESS_SCHEMA = [("business_id", "string"), ("full_address", "string"),
                   ("categories", "string")]
CATALOG_SCHEMA = [("item_id", "bigint"), ("title", "string"), ("genres", "string")]
RATING_SCHEMA = [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double")]


def parse_separated(lines: DataFrame, schema: list[tuple[str, str]],
                    separator: str = "::") -> DataFrame:
    """Split on a literal separator and type the leading fields by ``schema``.

    Fields after those in ``schema`` are ignored.
    """
    parts = F.split(F.col("value"), _regex_literal(separator), -1)
    cols = []
    for i, (name, kind) in enumerate(schema):
        field = _field(parts, i)
        cols.append((field if kind == "string" else F.trim(field).try_cast(kind)).alias(name))
    return lines.select(*cols)


def read_double_colon(spark: SparkSession, path: str,
                      schema: list[tuple[str, str]]) -> DataFrame:
    """``::``-separated lines from one file or a folder, typed by ``schema``."""
    return parse_separated(read_lines(spark, path), schema, "::")


# ----------------------------------------------------------- numeric vectors

def parse_item_matrix(lines: DataFrame) -> DataFrame:
    """``item r1 r2 ...`` (single spaces) into ``(item_id, ratings)``.

    The width is taken from each line.
    """
    parts = F.split(F.col("value"), " ", -1)
    ratings = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                          lambda x: F.when(x != "", x).try_cast("double"))
    return lines.select(F.get(parts, 0).try_cast("bigint").alias("item_id"),
                        ratings.alias("ratings"))


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Item vector lines from one file or a folder of files."""
    return parse_item_matrix(read_lines(spark, path))


def parse_labeled(lines: DataFrame) -> DataFrame:
    """``id,x1,...,xn,label`` into ``(row_id, features, label)``."""
    parts = F.split(F.col("value"), ",", -1)
    n = F.size(parts)
    features = F.transform(F.slice(parts, 2, F.greatest(n - 2, F.lit(0))),
                           lambda x: F.when(x != "", x).try_cast("double"))
    return lines.select(_field(parts, 0).try_cast("bigint").alias("row_id"),
                        features.alias("features"),
                        F.when(n >= 2, F.element_at(parts, -1)).try_cast("int").alias("label"))


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """Labelled numeric lines from one file or a folder of files."""
    return parse_labeled(read_lines(spark, path))


# -------------------------------------------------------------------- scores

SCORE_SCHEMA = [("key", "string"), ("score", "bigint")]


def parse_scores(lines: DataFrame) -> DataFrame:
    """``key<TAB>integer`` lines split at the last tab, so keys may hold tabs."""
    key = F.regexp_extract("value", r"^(.*)\t[^\t]*$", 1)
    score = F.regexp_extract("value", r"\t([^\t]*)$", 1)
    has_tab = F.col("value").contains("\t")
    return lines.select(F.when(has_tab, key).otherwise(F.col("value")).alias("key"),
                        F.when(has_tab, F.trim(score).try_cast("bigint")).alias("score"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """``key<TAB>integer`` lines, as ``write_key_value`` writes them."""
    return parse_scores(read_lines(spark, path))
