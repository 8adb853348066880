"""Group spelling variants: words that differ from a far more frequent one by a single character.

Every word is closed by a terminator and turned to begin at each of its places (the
rotations of a permuterm index). An edited character is then always the last one
of a rotation, so words that differ by one replaced character share the rotation
without it, and a word without the character is that rotation itself. Spark sorts
all rotations and reads one such prefix after the other. Neighbours are counted
and the most frequent one is picked from sums over the prefix; pairs are never formed.

A prefix has at most one word for each character of the alphabet, so no group
grows with the data. Words are counted before they are dealt, so frequent words
don't crowd a task either.

Defined cases: missing and empty texts have no words; repeated rows count each
time; an empty table gives no rows; texts may be of any length; columns other than
``text`` are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import materialize

#: A word is a longest run of these: Latin letters with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Closes a word in its rotations; no letter.
END = "$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n): how often each word occurs in all texts together, A-Z in lower case.

    Words of under ``shortest`` characters or under ``fewest`` occurrences are left out.
    """
    text = F.translate("text", _UPPER, _UPPER.lower())
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= fewest)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each word of ``counts`` (word, n) with a word one edit away.

    An edit inserts, deletes or replaces one character. ``near`` is the most
    frequent of the ``n_near`` such words; of equally frequent ones the first in code-point order.
    """
    turned = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    rotation = F.expr(f"concat(substring(word, at + 1), '{END}', left(word, at))")
    entries = turned.select(
        "n",
        F.explode(
            F.array(
                F.struct(rotation.alias("rest"), F.lit(None).cast("string").alias("edited")),
                F.struct(
                    F.when(F.col("at") > 0, F.expr(f"concat(substring(word, at + 1), '{END}', left(word, at - 1))")).alias("rest"),
                    F.expr("substring(word, at, 1)").alias("edited"),
                ),
            )
        ).alias("entry"),
    ).select("entry.*", "n").where("rest is not null")
    # A rotation holds its word: what follows the terminator, the edited character, what precedes the terminator.
    entries = entries.withColumn(
        "word", F.expr(f"concat(substring_index(rest, '{END}', -1), coalesce(edited, ''), substring_index(rest, '{END}', 1))")
    )
    # Dropping any letter of a run of equal ones gives the same word; only the first of the run counts.
    entries = entries.withColumn("first", F.expr("cast(edited <> right(rest, 1) as int)"))
    ranked = Window.partitionBy("rest").orderBy(F.desc("n"), "word")
    group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    scanned = entries.select(
        "word", "edited", "first",
        F.count("*").over(group).alias("size"),
        F.count("edited").over(group).alias("with_edited"),
        F.sum("first").over(group).alias("with_first"),
        F.row_number().over(ranked).alias("place"),
        F.first(best).over(group).alias("top"),
        F.lead(best).over(ranked).alias("next"),
    ).where("size > 1")
    without = F.col("size") - F.col("with_edited")
    near = F.when(F.col("edited").isNull(), F.col("with_first")).otherwise(F.col("with_edited") - 1 + F.col("first") * without)
    found = scanned.groupBy("word").agg(
        F.sum(near).alias("n_near"), F.min(F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top"))).alias("near")
    )
    return found.select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.less")).alias("near_n"))


def group_spellings(docs: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """Each word with the form that it is a variant of, if any.

    ``form`` is the most frequent word one edit away, if it occurs at least
    ``times`` as often; ``root`` follows forms to the last one (the word itself if
    it has none). Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    counts = materialize(count_words(docs, shortest, fewest))
    near = near_words(counts)
    is_form = F.col("near_n") >= times * F.col("n")
    found = materialize(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, root) until no root has a root itself; each pass doubles the steps taken.

    Frequencies grow with each step, so there are no circles and few passes.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = materialize(forms.join(further, "root", "left"))
        if ahead.where("further is not null").isEmpty():
            return forms
        forms = ahead.select("word", F.coalesce("further", "root").alias("root"))
