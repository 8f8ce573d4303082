"""Text column functions: tokens, counts, case, reversal, normalisation and Markdown rules.

Everything is a Spark SQL expression over the whole text (regular
expressions, array functions and higher-order functions), so long documents
are tokenised once per function inside the JVM with no Python round trip.
Patterns use Java regular expressions with explicit classes, so a letter is
``\\p{L}`` whatever the platform default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\n\r\f\x0B]"
# Token rules: maximal runs of ...
TOKEN_RULES = {
    "ws": r"[^ \t\n\r\f\x0B]+",  # non-white-space characters
    "word": r"[\p{L}\p{N}_]+",  # letters, digits and underscore
    "alnum": r"[\p{L}\p{N}]+",  # letters and digits
    "hyphenated": r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*",  # words joined by single ' or -
    "ascii": r"[A-Za-z]+",  # ASCII letters only
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c: Column | str) -> Column:
    return F.coalesce(_c(c), F.lit(""))


def tokens(c: Column | str, rule: str = "ws") -> Column:
    """Array of tokens under one of ``TOKEN_RULES``; null text gives an empty array."""
    return F.regexp_extract_all(or_empty(c), F.lit(TOKEN_RULES[rule]), 0)


def count_matches(c: Column | str, pattern: str) -> Column:
    """Non-overlapping matches of ``pattern``; 0 for null text."""
    return F.regexp_count(or_empty(c), F.lit(pattern)).cast("bigint")


def word_count(c: Column | str, rule: str = "ws") -> Column:
    return count_matches(c, TOKEN_RULES[rule])


def strip_ws(c: Column | str) -> Column:
    return F.regexp_replace(_c(c), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that follows a non-letter or starts the text; lower-case the others."""
    runs = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.when(_c(c).isNotNull(), F.array_join(fixed, ""))


def chars(c: Column | str) -> Column:
    """The text as an array of single characters."""
    return F.regexp_extract_all(_c(c), F.lit(r"(?s)."), 0)


def alternate_case(c: Column | str) -> Column:
    """Even character positions upper-cased, odd ones lower-cased."""
    alt = F.transform(chars(c), lambda ch, i: F.when(i % 2 == 0, F.upper(ch)).otherwise(F.lower(ch)))
    return F.when(_c(c).isNotNull(), F.array_join(alt, ""))


def capitalise_sentences(c: Column | str) -> Column:
    """Upper-case the first letter of the text and the first letter after each . ! or ?."""
    pieces = F.split(_c(c), r"(?<=[.!?])", -1)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(
            F.regexp_extract(p, r"^([^\p{L}]*)", 1),
            F.upper(F.regexp_extract(p, r"^[^\p{L}]*(\p{L})", 1)),
            F.regexp_extract(p, r"(?s)^[^\p{L}]*\p{L}(.*)$", 1),
        ),
    )
    return F.when(_c(c).isNotNull(), F.array_join(fixed, ""))


def flat_text(c: Column | str) -> Column:
    """White-space runs to single spaces, trimmed, then sentence starts capitalised."""
    return F.when(_c(c).isNotNull(), capitalise_sentences(F.array_join(tokens(c, "ws"), " ")))


def layout_text(c: Column | str) -> Column:
    """Spaces and tabs collapsed inside lines, lines right-trimmed, blank-line runs cut to one, trimmed."""
    t = F.regexp_replace(_c(c), r"[ \t]+", " ")
    t = F.regexp_replace(t, r" +(\n|$)", "$1")
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return strip_ws(t)


def remove_punctuation(c: Column | str) -> Column:
    return F.regexp_replace(_c(c), r"[^\p{L}\p{N}\s]", "")


def reverse_words(c: Column | str) -> Column:
    return F.when(_c(c).isNotNull(), F.array_join(F.reverse(tokens(c, "ws")), " "))


def reverse_each_word(c: Column | str) -> Column:
    return F.when(_c(c).isNotNull(), F.array_join(F.transform(tokens(c, "ws"), lambda w: F.reverse(w)), " "))


def sum_ints(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(arr: Column) -> Column:
    """Running totals of an array of integers."""
    return F.aggregate(
        arr, F.array().cast("array<bigint>"),
        lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0).cast("bigint")) + x)),
    )
