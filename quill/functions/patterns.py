"""Query pieces: splitting, validation and term-matching predicates.

A search query is split at single spaces; empty pieces are ignored. Each piece
is a regular expression in Java syntax (the dialect of Spark's ``rlike``) that
must match a whole index term, case-sensitively.

Plain-word pieces become an ``isin`` test, which Spark pushes down to the
Parquet scan of a stored index; other pieces become anchored ``rlike`` tests,
guarded by ``startswith`` on their literal prefix when they have one, which
Spark also pushes down and which lets Parquet skip row groups of a term-sorted
index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters with a special meaning in Java regular expressions outside a class.
REGEX_SPECIAL = set("\\^$.|?*+()[]{}")

# Quantifiers that can make the preceding character optional.
OPTIONAL_QUANTIFIERS = set("?*{")


def split_query(query: str) -> list[str]:
    """Pieces of a query split at single spaces, empty pieces dropped."""
    return [p for p in query.split(" ") if p != ""]


def is_literal(piece: str) -> bool:
    """True when a piece holds no regular-expression operator."""
    return not any(c in REGEX_SPECIAL for c in piece)


def literal_prefix(piece: str) -> str:
    """The literal text every full match of ``piece`` must start with."""
    if "|" in piece:
        return ""
    prefix = []
    for i, c in enumerate(piece):
        if c in REGEX_SPECIAL:
            if c in OPTIONAL_QUANTIFIERS and prefix:
                prefix.pop()
            break
        prefix.append(c)
    return "".join(prefix)


def compiles(piece: Column) -> Column:
    """True when a piece is a valid Java regular expression (JVM-side check)."""
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), piece
    ).isNotNull()


def anchored(piece: Column) -> Column:
    r"""A pattern that matches exactly the strings ``piece`` fully matches; null if ``piece`` is invalid.

    A piece may end in an open ``\Q`` quote or, under ``(?x)``, in a comment, which
    would swallow the closing bracket; the first wrapping that compiles is used.
    """
    ends = ("", "\\E", "\n", "\\E\n")
    wrapped = [F.concat(F.lit("\\A(?:"), piece, F.lit(end + ")\\z")) for end in ends]
    return F.when(compiles(piece), F.coalesce(*(F.when(compiles(w), w) for w in wrapped)))


def anchored_patterns(pieces: list[str]) -> list[str]:
    """:func:`anchored` of each piece; raises ValueError naming every piece that does not compile."""
    if not pieces:
        return []
    spark = SparkSession.active()
    rows = spark.createDataFrame([(p,) for p in pieces], "piece string").select("piece", anchored(F.col("piece")).alias("regex")).collect()
    if bad := [r.piece for r in rows if r.regex is None]:
        raise ValueError(f"invalid pattern(s) in query: {bad!r}")
    found = {r.piece: r.regex for r in rows}
    return [found[p] for p in pieces]


def require_valid(spark: SparkSession, pieces: list[str]) -> None:
    """Raise ValueError naming every piece that does not compile."""
    anchored_patterns(pieces)


def term_predicate(term: Column, pieces: list[str]) -> Column:
    """True for terms fully matched by at least one piece.

    Plain words alone give an ``isin`` test. When patterns are present and
    every one has a literal prefix, a coarse test made only of ``isin`` and
    ``startswith`` (which Spark pushes into the Parquet scan, so a term-sorted
    stored index skips row groups no piece can match) is combined with the
    exact pattern tests; the exact part is kept free of the coarse tests so the
    optimizer cannot fold the two together. With no pieces the predicate is
    constant false.
    """
    literals = sorted({p for p in pieces if is_literal(p)})
    patterns = sorted({p for p in pieces if not is_literal(p)})
    if not patterns:
        return term.isin(literals) if literals else F.lit(False)
    exact = reduce(
        lambda a, b: a | b,
        [term.rlike(p) for p in anchored_patterns(patterns)] + [term.rlike("\\A(?:\\Q" + w + "\\E)\\z") for w in literals],
    )
    prefixes = [literal_prefix(p) for p in patterns]
    if not all(prefixes):
        return exact
    guards = [term.startswith(prefix) for prefix in sorted(set(prefixes))]
    if literals:
        guards.append(term.isin(literals))
    return reduce(lambda a, b: a | b, guards) & exact
