"""Column functions for tokens, targets, cleaned text and content ids.

A token is a maximal run of ASCII letters, digits and underscore; every other
character only separates tokens.  Tokens are lower-cased after matching.  Only
two non-ASCII characters lower-case into ASCII (U+0130 and U+212A); both are
separators, so blanking them and lower-casing the whole text before matching
gives exactly the lower-cased matches.  That keeps tokenising inside
whole-stage code generation with no per-token lambda; the blanking itself
only runs on the rare texts that hold one of the two characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form a token, as matched in the text before lower-casing.
TOKEN_PATTERN = r"[A-Za-z0-9_]+"
# The same class after lower-casing the text.
LOWER_TOKEN_PATTERN = r"[a-z0-9_]+"
# Non-ASCII characters whose lower-case form contains ASCII letters.
CASE_FOLD_INTO_ASCII = "İK"
# A line that starts with this closes a document in a raw import file.
DOCUMENT_MARKER = "---END.OF.DOCUMENT---"
# Replacement for every byte of raw text at or above 0x80.
REPLACEMENT_CHAR = "�"
# Prefix of content ids: 'post_' plus the lower-case hex MD5 of the text.
CONTENT_ID_PREFIX = "post_"

_TARGET_RE = re.compile(TOKEN_PATTERN)


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text`` as ``array<string>``, in text order.

    NULL text gives NULL; empty text gives an empty array.
    """
    col = F.col(text) if isinstance(text, str) else text
    has_fold = F.lit(False)
    for ch in CASE_FOLD_INTO_ASCII:
        has_fold = has_fold | (F.instr(col, ch) > 0)
    blanked = F.when(has_fold, F.translate(col, CASE_FOLD_INTO_ASCII,
                                           " " * len(CASE_FOLD_INTO_ASCII))).otherwise(col)
    return F.regexp_extract_all(F.lower(blanked), F.lit(LOWER_TOKEN_PATTERN), 0)


def normalize_target(target: str | None) -> str:
    """Lower-case a target word and check that it is exactly one token.

    Raises ``ValueError`` before any Spark job starts, so that a bad target
    never reaches the executors.
    """
    if target is None:
        raise ValueError("target word is missing")
    folded = target.lower()
    if not _TARGET_RE.fullmatch(folded):
        raise ValueError(
            f"target {target!r} is not one token of ASCII letters, digits or underscore")
    return folded


def is_single_token(col: Column) -> Column:
    """True when a (lower-cased) string column is exactly one token."""
    return F.coalesce(col.rlike("^" + TOKEN_PATTERN + r"\z"), F.lit(False))


def latin1_text(raw: Column) -> Column:
    """Decode bytes one character per byte (U+0000 to U+00FF)."""
    return F.decode(raw, "ISO-8859-1")


def replace_high_chars(latin1: Column) -> Column:
    """Replace every character U+0080 to U+00FF (one raw byte each) with U+FFFD."""
    return F.regexp_replace(latin1, r"[\x{80}-\x{FF}]", REPLACEMENT_CHAR)


def count_high_chars(latin1: Column) -> Column:
    """Number of characters U+0080 to U+00FF, i.e. high bytes of the raw line."""
    return F.length(latin1) - F.length(F.regexp_replace(latin1, r"[\x{80}-\x{FF}]", ""))


def content_id(text: Column | str) -> Column:
    """'post_' plus the lower-case hex MD5 of the text encoded as UTF-8."""
    col = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(CONTENT_ID_PREFIX), F.md5(F.encode(col, "UTF-8")))


def base_name(path: Column | str) -> Column:
    """Part of a path after its last '/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def is_selected_name(name: Column) -> Column:
    """Import file selection: the name ends with '.bz2' or contains '.txt'."""
    return name.endswith(".bz2") | name.contains(".txt")


def is_compressed_name(name: Column) -> Column:
    """Files whose names end with '.bz2' hold bzip2 bytes."""
    return name.endswith(".bz2")
