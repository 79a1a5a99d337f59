"""Text patterns for message tokens and hashtags (Java regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Letters, digits and underscore: the characters of words, mentions and tags.
WORD_CHARS = r"[\p{L}\p{Nd}_]"

#: One token, tried in this order at each position, left to right:
#: a link ("http://" or "https://" and the following non-space characters),
#: a mention ("@" and a run of word characters), a word that ends in "n"
#: directly followed by "'t" and no further letter (the word without that
#: "n"), the token "n't" itself, a plain word, and finally any other single
#: non-space character. White space is never part of a token.
TOKEN_PATTERN = (
    r"(?U)https?://\S*"
    rf"|@{WORD_CHARS}+"
    rf"|{WORD_CHARS}+(?=n't(?!\p{{L}}))"
    r"|n't(?!\p{L})"
    rf"|{WORD_CHARS}+"
    r"|\S"
)

#: The ASCII punctuation characters; a token that is exactly one of them
#: is dropped by cleaning.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: A hashtag: "#" and a maximal run of word characters.
HASHTAG_PATTERN = rf"(?U)#{WORD_CHARS}+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags (with ``#``) of ``text``."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0), lambda t: F.lower(t)))


def is_single_punctuation(token: Column) -> Column:
    """True for a token that is exactly one ASCII punctuation character."""
    return (F.length(token) == 1) & F.array_contains(
        F.array(*[F.lit(c) for c in ASCII_PUNCTUATION]), token)


def message_time(written: Column) -> Column:
    """The time of ``Mon Jan 01 00:49:34 +0000 2018``; null if written otherwise. The weekday is not checked."""
    return F.try_to_timestamp(F.regexp_extract(written, "^[A-Za-z]{3} (.*)$", 1), F.lit("MMM dd HH:mm:ss Z yyyy"))
