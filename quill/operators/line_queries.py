"""Searches of lines: exact phrases, words combined by AND, OR, NOT and brackets, and words in any form.

The first two are filters on the tokens of a line: they read each line once and need
no index and no shuffle. Exact phrases see words, too, that the index leaves out.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.stemming import stem, stems
from quill.functions.text import standard_terms, standard_tokens


def query_tokens(spark: SparkSession, query: str) -> list[str]:
    """Tokens of a lower-cased query, by the rules that cut the corpus."""
    return spark.range(1).select(standard_tokens(F.lower(F.lit(query)))).first()[0]


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Those tokens of a lower-cased query that count as index terms."""
    return spark.range(1).select(standard_terms(F.lower(F.lit(query)))).first()[0]


def search_exact_phrase(lines: DataFrame, words: list[str]) -> DataFrame:
    """``(path, doc, line_no, pos, line_text)`` for each place where ``words`` stand next to each other in this order.

    ``lines`` is ``(path, doc, line_no, line_text)``; ``pos`` is the position of the
    first word, from 1. Lines that lack one of the words are dropped before they
    are cut into tokens. No words are found nowhere.
    """
    if not words:
        return lines.select("path", "doc", "line_no", F.lit(0).alias("pos"), "line_text").where(F.lit(False))
    has_all = reduce(lambda a, b: a & b, [F.contains("line_text", F.lit(w)) for w in sorted(set(words))])
    cut = lines.where(has_all).withColumn("tokens", standard_tokens(F.col("line_text"))).where(F.size("tokens") >= len(words))
    here = lambda i: reduce(lambda a, b: a & b, [F.get("tokens", i + k) == F.lit(w) for k, w in enumerate(words)])
    starts = F.filter(F.sequence(F.lit(0), F.size("tokens") - len(words)), here)
    return cut.select("path", "doc", "line_no", F.explode(starts).alias("i"), "line_text").select(
        "path", "doc", "line_no", (F.col("i") + 1).cast("int").alias("pos"), "line_text"
    )


def boolean_predicate(query: str, terms: Column) -> Column:
    """The condition that a boolean query puts on the array of a line's terms.

    NOT binds tightest, then AND, then OR; words are lower-cased and compared
    exactly. Raises ValueError if the query is malformed.
    """
    parts = re.findall(r"[()]|[^ ()]+", query)
    at = 0

    def peek() -> str | None:
        return parts[at] if at < len(parts) else None

    def chain(operator: str, operand) -> Column:
        nonlocal at
        found = [operand()]
        while peek() == operator:
            at += 1
            found.append(operand())
        return reduce(lambda a, b: a & b if operator == "AND" else a | b, found)

    def either() -> Column:
        return chain("OR", lambda: chain("AND", single))

    def single() -> Column:
        nonlocal at
        part = peek()
        at += 1
        if part == "NOT":
            return ~single()
        if part == "(":
            inner = either()
            if peek() != ")":
                raise ValueError(f"a bracket is not closed in {query!r}")
            at += 1
            return inner
        if part in (None, ")", "AND", "OR"):
            raise ValueError(f"a word is missing before {part or 'the end'!r} in {query!r}")
        return F.array_contains(terms, F.lower(F.lit(part)))

    found = either()
    if peek() is not None:
        raise ValueError(f"an operator is missing before {peek()!r} in {query!r}")
    return found


def search_boolean(lines: DataFrame, query: str) -> DataFrame:
    """The rows of ``lines (…, line_text)`` whose index terms satisfy a boolean query; lines without terms take part."""
    condition = boolean_predicate(query, F.col("terms"))
    return lines.withColumn("terms", standard_terms(F.col("line_text"))).where(condition).drop("terms")


def search_stemmed(lines: DataFrame, words: list[str]) -> DataFrame:
    """``(path, doc, line_no, terms, line_text)`` for each line that holds a form of every word.

    A form is an index term with the same stem; ``terms`` lists those on the line. Only
    distinct terms are stemmed, and of these only the ones that start like a wanted
    stem, as stemming keeps first letters. No words are found nowhere.
    """
    wanted = sorted({stem(w) for w in words})
    starts = F.substring("term", 1, 1).isin(sorted({w[:1] for w in wanted}))
    keys = ["path", "doc", "line_no", "line_text"]
    on_line = lines.select(*keys, F.explode(F.array_distinct(standard_terms(F.col("line_text")))).alias("term")).where(starts)
    forms = on_line.select("term").distinct().withColumn("stem", stems("term")).where(F.col("stem").isin(wanted))
    # The forms of a query's words are few; sending them to the lines keeps those with a frequent word spread over all tasks.
    found = on_line.join(F.broadcast(forms), "term").groupBy(*keys).agg(
        F.array_sort(F.collect_list("term")).alias("terms"), F.count_distinct("stem").alias("n")
    )
    return found.where(F.col("n") == len(wanted)).select("path", "doc", "line_no", "terms", "line_text")
