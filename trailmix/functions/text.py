"""Tokenizing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# A word is a maximal run of the letters a-z; every other character separates.
LETTER_RUN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii_case(text) -> Column:
    """Fold only A-Z to a-z. Unicode lower-casing is avoided on purpose: it would
    turn some non-ASCII letters (the Kelvin sign, dotted I) into a-z."""
    return F.translate(_col(text), UPPER_ASCII, LOWER_ASCII)


def letter_tokens(text, drop_last: bool = False) -> Column:
    """Lower-case a-z words of a text, in order; null or empty text gives [].

    ``drop_last=True`` removes a trailing run of letters first, reproducing a
    tokenizer that only emits a word when it meets a separator.
    """
    t = F.coalesce(fold_ascii_case(text), F.lit(""))
    if drop_last:
        t = F.regexp_replace(t, "[a-z]+$", "")
    return F.regexp_extract_all(t, F.lit(LETTER_RUN), 0)


def space_words(line) -> Column:
    """Split at every single space, keeping empty words (an empty line is one empty word)."""
    return F.split(_col(line), " ", -1)


def city_label(place_name) -> Column:
    """Place name up to its first comma (all of it when there is none)."""
    return F.substring_index(_col(place_name), ",", 1)


def state_label(place_name) -> Column:
    """Text after the last comma of a place name, trimmed of spaces; null without a comma."""
    p = _col(place_name)
    return F.when(p.contains(","), F.trim(F.substring_index(p, ",", -1)))
