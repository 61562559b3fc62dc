"""Tokens and word shingles as Spark column expressions (JVM-side, codegen'd).

Tokenization follows a whitespace split on runs of six separator characters:
space, tab, line feed, vertical tab (U+000B), form feed and carriage return.
Nothing else separates, so a no-break space stays inside a token.

* Leading separators give an empty first token; trailing separators give none.
* The empty text gives ``[""]``; a text of separators only gives ``[]``.
* Case, punctuation and Unicode form are kept.

Every derived value goes through the *normalized* text: each separator run
replaced by one space and a trailing space removed.  Splitting it on single
spaces gives the tokens, and a shingle of k tokens is one substring of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six separator characters, as a Java regex character class.
SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"
SEPARATOR_RUN = SEPARATORS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(text) -> Column:
    """Tokens joined by one space; null when the text is null or has no tokens.

    Trailing separators are trimmed (a pattern anchored at the end would rescan
    every inner run), then the remaining runs collapse to one space.
    """
    t = _col(text)
    stripped = F.rtrim(t, F.lit(" \t\n\x0b\f\r"))
    blank = (stripped == F.lit("")) & (t != F.lit(""))
    return F.when(blank, F.lit(None).cast("string")).otherwise(F.regexp_replace(stripped, SEPARATOR_RUN, " "))


def tokens(text) -> Column:
    """``array<string>`` of tokens; null for a null text."""
    norm = normalized_text(text)
    return (F.when(_col(text).isNull(), F.lit(None).cast("array<string>"))
            .when(norm.isNull(), F.array().cast("array<string>"))
            .otherwise(F.split(norm, " ", -1)))


def token_count(text) -> Column:
    """Number of tokens, without building the array (0 for a null text)."""
    norm = normalized_text(text)
    return F.when(norm.isNull(), F.lit(0)).otherwise(
        F.length(norm) - F.length(F.regexp_replace(norm, " ", "")) + 1).cast("long")


def shingle_pattern(k: int) -> str:
    """Regex whose group 1 is each shingle of a normalized text, in order.

    A token starts at the beginning of the text or after a space; the
    lookahead captures that token and the next k - 1, so matches overlap.
    A text of fewer than k tokens is captured whole, once, at its start.
    """
    if k < 1:
        raise ValueError("shingle length k must be at least 1")
    full = "[^ ]*(?: [^ ]*){%d}" % (k - 1)
    if k == 1:
        return "(?:^|(?<= ))(?=(%s))" % full
    short = "(?<![\\s\\S])[^ ]*(?: [^ ]*){0,%d}\\z" % (k - 2)
    return "(?:^|(?<= ))(?=(%s|%s))" % (full, short)


def shingles_of_normalized(norm, k: int) -> Column:
    """Word k-shingles of a normalized text column (see ``normalized_text``).

    T >= k tokens give the T - k + 1 runs of k consecutive tokens joined by one
    space; 0 < T < k give one shingle of all tokens; no tokens (null) give none.
    Built by one linear regex scan, inside generated code.
    """
    runs = F.regexp_extract_all(_col(norm), F.lit(shingle_pattern(k)), 1)
    return F.coalesce(runs, F.array().cast("array<string>"))


def shingles(text, k: int) -> Column:
    """Word k-shingles of a text column, in order and with repeats; null for a null text."""
    return F.when(_col(text).isNull(), F.lit(None).cast("array<string>")).otherwise(
        shingles_of_normalized(normalized_text(text), k))


def with_shingles(df: DataFrame, k: int, text_col: str = "text", out: str = "shingles") -> DataFrame:
    """Add the word k-shingles of ``text_col`` as column ``out``."""
    return df.withColumn(out, shingles(F.col(text_col), k))


def shingle_count(text, k: int) -> Column:
    """Number of shingles with repeats: max(T - k + 1, 1) for T > 0, else 0."""
    t = token_count(text)
    return F.when(t >= k, t - (k - 1)).when(t > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def code_point_length(text) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(text)).cast("long")


def utf8_length(text) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(text)).cast("long")


def has_non_ascii(text) -> Column:
    """True when some code point is above U+007F."""
    return F.octet_length(_col(text)) > F.length(_col(text))
