"""Similar index terms for words that are not in the index.

Two words within a few deletions, insertions and replacements of each other become
equal when as many letters are left out of both. Words and terms meet on these
shortened forms, so no word is compared with the whole vocabulary, and the edit
distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Code points up to which words meet terms on shortened forms; the few longer ones meet all terms of about their length.
LONGEST = 24


def allowed_distance(word: Column) -> Column:
    """Edits allowed by length: none up to 2 code points, one up to 5, two for longer words."""
    return F.when(F.length(word) <= 2, 0).when(F.length(word) <= 5, 1).otherwise(2)


def _shortened(word: Column, most: int) -> Column:
    """``word`` and all forms with up to ``most`` code points left out."""
    forms = out = F.array(word)
    for _ in range(most):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))))))
        out = F.array_union(out, forms)
    return out


def suggest_terms(words: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``(word, rank, term, distance, docs)``: up to ``k`` similar terms for each of ``words (word)``.

    ``terms`` is ``(term, docs)``. Words are compared lower-cased and without the
    spaces around them; nearer terms come first, then those in more documents.
    """
    asked = words.select("word", F.lower(F.trim("word")).alias("compared"))
    asked = asked.withColumn("most", allowed_distance(F.col("compared")))
    short = asked.where(F.length("compared") <= LONGEST)
    # A term's forms depend on the longest word that may reach it.
    reached = F.when(F.length("term") <= 3, 1).otherwise(2)
    forms = terms.where(F.length("term") <= LONGEST + 2)
    forms = forms.select("term", "docs", F.explode(F.when(reached == 1, _shortened(F.col("term"), 1)).otherwise(_shortened(F.col("term"), 2))).alias("form"))
    own = F.when(F.col("most") == 0, F.array("compared")).when(F.col("most") == 1, _shortened(F.col("compared"), 1)).otherwise(_shortened(F.col("compared"), 2))
    met = short.select("word", "compared", "most", F.explode(own).alias("form")).join(forms, "form").drop("form").distinct()
    long_ = asked.where(F.length("compared") > LONGEST).withColumn("length", F.explode(F.expr("sequence(length(compared) - 2, length(compared) + 2)")))
    met = met.unionByName(long_.join(terms.withColumn("length", F.length("term")), "length").drop("length"))
    near = met.withColumn("distance", F.levenshtein("compared", "term")).where("distance <= most")
    order = Window.partitionBy("word").orderBy("distance", F.desc("docs"), "term")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("word", "rank", "term", "distance", "docs")
