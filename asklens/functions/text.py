"""Text cleaning, tokenising and tag normalisation as Spark column expressions.

Three cleaners serve three jobs and differ on purpose:

* ``clean_alnum``   letters and digits (word counts); null becomes "".
* ``clean_letters`` letters only, digits separate words (TF-IDF); null becomes "".
* ``clean_cluster`` digits, ASCII letters and lower-case Vietnamese letters
  only, so accented capitals separate words (topic model); null stays null.

Each turns every run of characters outside its alphabet into one space,
lower-cases and trims.  No Unicode normalisation is applied: decomposed
accents split words.  The Vietnamese alphabet is generated from its
vowels, tone marks and ``đ`` rather than listed.
"""

from __future__ import annotations

import unicodedata
from string import ascii_letters, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese vowel letters (without tone) and the five tone marks as combining
# characters: grave, acute, hook above, tilde, dot below.
VI_VOWELS = "aăâeêioôơuưy"
VI_TONE_MARKS = ("̀", "́", "̉", "̃", "̣")


def _vietnamese_lower() -> str:
    letters = set()
    for v in VI_VOWELS:
        letters.add(v)
        for t in VI_TONE_MARKS:
            letters.add(unicodedata.normalize("NFC", v + t))
    letters.add("đ")
    return "".join(sorted(c for c in letters if not c.isascii()))


VI_LOWER = _vietnamese_lower()
VI_UPPER = "".join(c.upper() for c in VI_LOWER)


def as_ranges(chars: str) -> str:
    """A regex character-class body for ``chars`` with consecutive code points as ranges, long ones first."""
    points = sorted({ord(c) for c in chars})
    runs: list[list[int]] = []
    for p in points:
        if runs and p == runs[-1][-1] + 1:
            runs[-1].append(p)
        else:
            runs.append([p])
    runs.sort(key=len, reverse=True)
    return "".join(chr(r[0]) if len(r) == 1 else f"{chr(r[0])}-{chr(r[-1])}" for r in runs)


def _small_letters(ascii_chars: str) -> str:
    """A Java regex character-class body for ``ascii_chars`` and the small Vietnamese letters beyond ASCII.

    Java tests the parts of a class one after another for each character of a text.  Single characters
    below 256 share one table, so they are listed and come first.  Other letters are looked for only in
    their part of Unicode, where capitals and small letters alternate: both are in few ranges, and the
    small ones are those of type ``Ll``.
    """
    near = [c for c in VI_LOWER if ord(c) < 256]
    far = as_ranges("".join(c for c in VI_LOWER + VI_UPPER if ord(c) >= 256))
    return f"[{ascii_chars}{''.join(near)}][[\u0100-\u1eff]&&[{far}]&&[\\p{{Ll}}]]"


LETTER_ALPHABET = ascii_letters + VI_LOWER + VI_UPPER
ALNUM_ALPHABET = digits + LETTER_ALPHABET
CLUSTER_ALPHABET = _small_letters(ascii_letters + digits)


def squash(text: Column, alphabet: str) -> Column:
    """Every run outside ``alphabet`` becomes one space; lower-case; trim spaces.

    Arrow's regular expressions read a text in one pass, whatever the size of the alphabet.
    """
    outside = f"[^{alphabet}]+"

    @F.arrow_udf("string")
    def squashed(texts: pa.Array) -> pa.Array:
        return pc.utf8_trim(pc.utf8_lower(pc.replace_substring_regex(texts, outside, " ")), " ")

    return squashed(text)


def clean_alnum(text: Column) -> Column:
    """Letters and digits kept; null becomes the empty string."""
    return squash(F.coalesce(text, F.lit("")), ALNUM_ALPHABET)


def clean_letters(text: Column) -> Column:
    """Letters kept, digits separate words; null becomes the empty string."""
    return squash(F.coalesce(text, F.lit("")), LETTER_ALPHABET)


def clean_cluster(text: Column) -> Column:
    """Digits, ASCII letters and lower-case Vietnamese letters kept; null stays null."""
    return F.trim(F.lower(F.regexp_replace(text, f"[^{CLUSTER_ALPHABET}]+", " ")))


def split_words(text: Column) -> Column:
    """Split on single spaces; the empty string gives one empty token."""
    return F.split(text, " ")


def content_tokens(cleaned: Column, stop_words: frozenset[str]) -> Column:
    """Tokens of a cleaned text without empty tokens and stop words."""
    stops = sorted(stop_words)
    return F.filter(split_words(cleaned),
                    lambda t: (t != "") & ~t.isin(stops) if stops else t != "")


def drop_stop_tokens(tokens: Column, stop_words: frozenset[str]) -> Column:
    """Remove stop words from a token array, keeping order and repeats."""
    stops = sorted(stop_words)
    if not stops:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stops))


def clean_terms(text: Column, stop_words: frozenset[str]) -> Column:
    """The TF-IDF text: letters-only cleaning, stop words removed, joined by spaces."""
    return F.array_join(drop_stop_tokens(split_words(clean_letters(text)), stop_words), " ")


def normalize_tag(tag: Column) -> Column:
    """A tag without outer U+0020 spaces, lower-cased; tabs and newlines stay."""
    return F.lower(F.trim(tag))


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def collapse_space(text: Column) -> Column:
    """Collapse Unicode white-space runs to one space and strip the ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def clean_title(text: Column) -> Column:
    """A page title as a record field: CR and LF deleted, outer white space stripped."""
    return strip_outer_space(F.translate(text, "\r\n", ""))
