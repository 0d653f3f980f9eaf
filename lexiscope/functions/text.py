"""Text cleaning and tokenising as Spark column expressions.

The patterns are the cleaning rules for social posts, applied in order:

1. a handle ``@name`` of 1 to 15 word characters, together with the one
   character before it (so ``a,@bob-b`` keeps ``a`` and ``-b``);
2. an http, https, ftp or ftps link with at most one white-space character
   before it; a link without a dot runs to the next period;
3. every run of ASCII digits, also inside words (``gr8`` -> ``gr``);
4. every ASCII punctuation character except the apostrophe.

``\\w`` means the ASCII word characters ``[A-Za-z0-9_]``.  Java reads ``\\b`` with
Unicode letters as word characters, so the handle rule spells the ASCII word
boundary out as a look-ahead.  Nothing is trimmed and no space is inserted.

Tokens are maximal runs of Unicode letters, marks, digits or underscore, joined
across single apostrophes (ASCII or typographic) and periods, taken from the
lower-cased text: ``don't``, ``it’s`` and ``t.co`` are single tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning rules, in the order they are applied (Java regular expressions).
HANDLE_PATTERN = r"(^|[^@\w])@(\w{1,15})(?!\w)"
URL_PATTERN = r"\s?(f|ht)tps?://[^.]*[.|/]\S*"
DIGIT_PATTERN = r"[0-9]+"
PUNCTUATION_PATTERN = r"[!-&(-/:-@\[-`{-~]"

# One token: word characters, optionally joined by one apostrophe (' or U+2019) or period.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['\x{2019}.][\p{L}\p{M}\p{N}_]+)*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_handles(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), HANDLE_PATTERN, "")


def strip_urls(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def strip_digits(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), DIGIT_PATTERN, "")


def strip_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), PUNCTUATION_PATTERN, "")


def clean_text(text: Column | str) -> Column:
    """All four cleaning rules in order; null stays null."""
    return strip_punctuation(strip_digits(strip_urls(strip_handles(text))))


def token_array(text: Column | str) -> Column:
    """The tokens of the lower-cased text, left to right; null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )
