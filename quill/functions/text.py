"""Column expressions for the two tokenizing rule sets.

Everything here is a built-in Spark expression, so tokenizing runs inside
whole-stage code generation on the executors; no Python runs per row.

Standard rules (the positional index): text is split at LF only, empty lines
are dropped and the rest numbered from 1; lines are lower-cased; a token is a
maximal run of non-delimiter characters, numbered from 1 within its line; a
token becomes an index term when it has at least three code points and starts
with a-z.

Compact rules (the line-free index): text is split at LF, CR or CRLF; a wider
delimiter set applies; only tokens starting with a-z are kept, of any length,
numbered from 0 among the kept tokens of a line; the line number is always 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter characters of the standard rules:
# [ ] \ / + * - _ . , : ; ! ? ( ) < > " { } space TAB LF CR
STANDARD_DELIMITERS = r'\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r'

# The compact rules add: & # ~ @ $ % ^ |
COMPACT_DELIMITERS = STANDARD_DELIMITERS + r"&#~@$%^|"

# A token: a maximal run of characters that are not delimiters.
STANDARD_TOKEN = f"[^{STANDARD_DELIMITERS}]+"

# A standard index term, found directly: a token of 3+ code points whose first
# character is a-z (the look-behind makes sure it starts a token).
STANDARD_TERM = f"(?<![^{STANDARD_DELIMITERS}])[a-z][^{STANDARD_DELIMITERS}]{{2,}}"

# A kept compact token: starts a token and begins with a-z.
COMPACT_TERM = f"(?<![^{COMPACT_DELIMITERS}])[a-z][^{COMPACT_DELIMITERS}]*"

# Non-empty lines: runs of characters other than LF (a CR stays in the line).
STANDARD_LINE = r"[^\n]+"

# Compact lines: runs of characters other than CR and LF.
COMPACT_LINE = r"[^\r\n]+"

MIN_TERM_LENGTH = 3

# Characters that keep a document name out of the text index formats: the
# problem name reported for each, in reporting order, with its pattern.
NAME_PROBLEMS = [
    ("space", "[ ]"),
    ("comma", "[,]"),
    ("colon", "[:]"),
    ("paren", "[)]"),
    ("tab", r"[\t]"),
    ("line_break", r"[\r\n]"),
]
UNWRITABLE_NAME = r"[ ,:)\t\r\n]"


def base_name(path: Column) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(path, "/", -1)


def extract_all(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def standard_lines(text: Column) -> Column:
    """Non-empty LF-separated lines of a text, in order."""
    return extract_all(text, STANDARD_LINE)


def compact_lines(text: Column) -> Column:
    """Non-empty lines of a text split at LF, CR or CRLF."""
    return extract_all(text, COMPACT_LINE)


def standard_tokens(line: Column) -> Column:
    """All tokens of a (lower-cased) line, before any term filter."""
    return extract_all(line, STANDARD_TOKEN)


def standard_terms(text: Column) -> Column:
    """The standard index terms of a lower-cased text, in order."""
    return extract_all(text, STANDARD_TERM)


def compact_terms(line: Column) -> Column:
    """The kept compact tokens of a lower-cased line, in order."""
    return extract_all(line, COMPACT_TERM)


def is_standard_term(token: Column) -> Column:
    """True for a token that the standard rules keep as an index term."""
    return (F.length(token) >= MIN_TERM_LENGTH) & F.substring(token, 1, 1).between("a", "z")


def unwritable_name(doc: Column) -> Column:
    """True for a document name that the text index formats cannot carry."""
    return doc.rlike(UNWRITABLE_NAME)


def name_problems(doc: Column) -> Column:
    """The problems of a document name, in the fixed reporting order."""
    flags = [F.when(doc.rlike(pattern), F.lit(name)) for name, pattern in NAME_PROBLEMS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
