"""Helpers for cleaning, matching and formatting string columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
    xxhash64,
)

from slipway.functions.logic import any_of

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ACCENTED_LATIN = range(0xC0, 0x180)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: Column) -> Column:
    """Return whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def normalised(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def plain_letters(text: Column) -> Column:
    """Normalize text to lowercase words, removing digits, punctuation and Latin diacritics."""
    accented = "".join(map(chr, _ACCENTED_LATIN))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    letters = regexp_replace(
        translate(lower(text), accented, unaccented), r"[\p{M}'\u2019]", ""
    )
    return trim(regexp_replace(letters, r"\P{L}+", " "))


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Return whether the text ends with any of the suffixes (case-sensitive)."""
    return any_of(text.endswith(suffix) for suffix in suffixes)


def contains_any(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the substrings (case-insensitive)."""
    return any_of(lower(text).contains(substring.lower()) for substring in substrings)


def matches_search(text: Column, search_term: str) -> Column:
    """Return whether the text contains a user-supplied search term (case-insensitive).

    `search_term` supports LIKE wildcards: `_` matches one character, `%` matches zero or more, and
    a backslash escapes the next character. All other characters are encoded as code points to
    prevent SQL or regex injection. Segments are matched with atomic groups to avoid backtracking,
    regardless of the number of `%` wildcards.
    """
    segments = [""]
    for token in re.findall(r"\\.|.", search_term.strip().lower(), flags=re.DOTALL):
        if token == "%":
            segments.append("")
        else:
            segments[-1] += "." if token == "_" else f"\\x{{{ord(token[-1]):x}}}"
    pattern = "".join(f"(?>.*?{segment})" for segment in segments if segment)
    return lower(text).rlike(rf"(?s)\A{pattern}") if pattern else text.isNotNull()


def is_one_edit_apart(text: Column, other: Column) -> Column:
    """Return whether the Levenshtein distance between the two strings is exactly 1."""
    return levenshtein(text, other, 1) == 1


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def format_postal_address(address: Column) -> Column:
    """Format a billing address on one line, returning null if any part other than `address2` is null."""
    street = concat_ws(" ", address["address1"], address["address2"])
    region = concat(address["state"], lit(" "), address["postal_code"])
    line = concat(street, lit(", "), address["city"], lit(", "), region)
    return when(address["address1"].isNotNull(), line)


def worksheet_title(type_name: Column) -> Column:
    """Convert a booking type to a worksheet title, replacing each underscore or punctuation run with a space."""
    return regexp_replace(type_name, r"[^\p{L}\p{N}_]+|_", " ")


def folder_name(title: Column) -> Column:
    """Build a short, path-safe ASCII slug with a hash suffix to distinguish titles, even null or empty ones."""
    slug = F.substring(regexp_replace(title, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat_ws("-", slug, concat(lit("x"), F.hex(xxhash64(title))))
