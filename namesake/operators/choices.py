"""Score names against lists of choices using the plain or the more lenient weighted score. No step shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    zip_with,
)

from namesake.functions.similarity import plain_score, weighted_scores
from namesake.functions.text import ColumnOrName, words
from namesake.operators.relational import with_columns_evaluated_once


def explode_choices(name_choices: DataFrame) -> DataFrame:
    """Explode ``choices`` into one row per entry, with ``choice_pos`` and ``choice`` columns."""
    return name_choices.select(
        "query_id", "query_name", posexplode("choices").alias("choice_pos", "choice")
    )


def with_plain_score(
    pairs: DataFrame, left: str = "query_name", right: str = "choice"
) -> DataFrame:
    """Add the ``score`` used for matching, which is sensitive to case, accents and word order."""
    return with_columns_evaluated_once(pairs, score=plain_score(left, right))


def with_weighted_scores(
    df: DataFrame, name: str = "query_name", choices: ColumnOrName = "choices"
) -> DataFrame:
    """Add ``scores``: one weighted score per choice, tolerant of case, punctuation, word order and partial names."""
    normalised = with_columns_evaluated_once(
        df, _ours=_normalise(name), _theirs=transform(choices, _normalise)
    )
    tokenised = with_columns_evaluated_once(
        normalised,
        _our_words=_sorted_words("_ours"),
        _their_words=transform("_theirs", _sorted_words),
    )

    def build_comparison_forms(choice: Column, choice_words: Column) -> Column:
        shared_words = array_intersect("_our_words", choice_words)
        word_lists = {
            "our_words": col("_our_words"),
            "their_words": choice_words,
            "shared": shared_words,
            "our_set": array_union(shared_words, "_our_words"),
            "their_set": array_union(shared_words, choice_words),
        }
        joined_forms = (
            array_join(word_list, " ").alias(form)
            for form, word_list in word_lists.items()
        )
        return struct(col("_ours").alias("ours"), choice.alias("theirs"), *joined_forms)

    with_forms = with_columns_evaluated_once(
        tokenised, _forms=zip_with("_theirs", "_their_words", build_comparison_forms)
    )
    return with_columns_evaluated_once(
        with_forms, scores=weighted_scores("_forms")
    ).select(*df.columns, "scores")


def with_weighted_score(
    pairs: DataFrame, left: str = "query_name", right: str = "choice"
) -> DataFrame:
    """Add the weighted ``score`` of two names."""
    return (
        with_weighted_scores(pairs, left, array(right))
        .withColumn("score", col("scores")[0])
        .drop("scores")
    )


def top_matches(name_choices: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` choices for each name by weighted score, breaking ties by choice position."""
    ranked_positions = sort_array(
        expr("transform(scores, (score, place) -> struct(-score, place))")
    )["place"]
    top_positions = posexplode(F.slice(ranked_positions, 1, limit)).alias(
        "rank", "choice_pos"
    )
    choice_exprs = ["choices[choice_pos] AS choice", "scores[choice_pos] AS score"]
    ranked = with_weighted_scores(name_choices).select("*", top_positions)
    return ranked.selectExpr(
        "query_id", "rank + 1 AS match_rank", "choice_pos", *choice_exprs
    )


def _normalise(name: ColumnOrName) -> Column:
    """Drop code points 128 to 255, replace non-word characters with spaces, lower-case and trim."""
    without_latin_1 = regexp_replace(coalesce(name, lit("")), r"[\x80-\xFF]", "")
    return trim(lower(regexp_replace(without_latin_1, r"[^\p{L}\p{N}_]", " ")))


def _sorted_words(name: ColumnOrName) -> Column:
    return sort_array(words(name))
