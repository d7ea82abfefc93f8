"""Deduplicate repeated runs of lines by winnowing, using only DataFrame functions.

A *window* is a span of ``min_lines`` lines, or of fewer lines that contain ``min_words`` words. The minimum line
hash of each window is a fingerprint (Schleimer, Wilkerson and Aiken, *Winnowing*, 2003), so two identical runs that
contain a window are guaranteed to share one. Each occurrence of a fingerprint is joined only to its first occurrence,
never to all the others, and the match is extended in both directions. Each occurrence stores up to one window of
context on either side; the extended matches of a longer run overlap and are merged into one.

A common line may first occur in a different context than the repeated run. Windows that the first occurrence does
not cover are therefore joined a second time, to the first occurrence of the whole window.

A duplicate passage may start and end mid-line. A repeated run that is too short on its own is therefore extended to
``min_words`` with every possible split of words from the previous and the next line, and each resulting passage is
joined to its own first occurrence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from namesake.llm.frames import (
    document_key,
    frees_shuffles,
    bind_once,
    join_document_results,
)
from namesake.operators.relational import join_skewed
from namesake.workspace import materialize

# ASCII whitespace, excluding the line feed.
_INLINE_WHITESPACE = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class RunThreshold:
    """The minimum size for a repeated run to be removed: ``min_lines`` lines or ``min_words`` words.

    Words that both occurrences share at the end of the previous line and at the start of the next line also count.
    Those two lines are kept, since they only match partially.
    """

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("a run needs at least one line and one word")


DEFAULT_RUN_THRESHOLD = RunThreshold()


@frees_shuffles
def repeated_runs(
    documents: DataFrame, size: RunThreshold = DEFAULT_RUN_THRESHOLD
) -> DataFrame:
    """Return the zero-based ``first_line`` and ``last_line`` of each span of a ``document`` that repeats earlier text.

    A line is in such a span if and only if it belongs to a run that meets the threshold and also starts earlier: in a
    document with a smaller ``doc_id``, or earlier in the same one. The first occurrence of a line is never included.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. Blank lines neither count towards nor
    interrupt a run. Null ids sort first, and a hash of the text breaks ties between equal ids. Exact duplicate rows
    are treated as one document, not as copies of each other.
    """
    lines = materialize(
        _lines_with_context(documents, size).withColumn(
            "windows", F.size(_winnowing_windows(size))
        )
    )
    occurrences = lines.filter("windows > 0").drop("windows")
    matches = materialize(_extend_matches(occurrences, size))
    unmatched_windows = F.filter(
        _winnowing_windows(size), lambda w: (w.up > col("up")) | (w.down > col("down"))
    )
    by_window = matches.select(*occurrences.columns, inline(unmatched_windows))
    by_window = by_window.withColumn(
        "fingerprint", xxhash64(_slice_context("hashes", col("up"), col("down")))
    )
    window_matches = _extend_matches(by_window.select(*occurrences.columns), size)
    duplicates = matches.unionByName(window_matches).filter(
        col("is_later") & _meets_run_threshold(col("up"), col("down"), size)
    )
    bounds = [
        "numbers[centre - up] AS first_line",
        "numbers[centre + down] AS last_line",
    ]
    long_runs = materialize(
        _merge_matches_into_runs(duplicates.selectExpr("document", *bounds))
    )
    short_runs = _find_short_repeats(lines, long_runs, size)
    return _merge_matches_into_runs(
        long_runs.unionByName(
            _filter_runs_in_long_passages(documents, short_runs, size)
        )
    )


def remove_repeated_runs(
    documents: DataFrame, size: RunThreshold = DEFAULT_RUN_THRESHOLD
) -> DataFrame:
    """Remove the ``repeated_runs`` from ``text``, and add ``removed_runs`` and a ``removed_lines`` count.

    No rows are dropped, and duplicate rows get the same result. A text without repeated runs is unchanged, even if
    it is null or empty. A text that consists entirely of repeated runs becomes empty.
    """
    runs = sort_array(collect_list(struct("first_line", "last_line"))).alias(
        "removed_runs"
    )
    with_runs = join_document_results(
        documents, repeated_runs(documents, size).groupBy("document").agg(runs)
    )
    removed = coalesce("removed_runs", array())

    def join_kept_lines(lines: Column) -> Column:
        starts = array_prepend(transform(removed, lambda run: run.last_line + 1), 0)
        ends = array_append(
            transform(removed, lambda run: run.first_line), F.size(lines)
        )
        kept_spans = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(kept_spans), "\n")

    return with_runs.withColumns(
        {
            "text": when(
                F.size(removed) > 0, bind_once(split("text", "\n"), join_kept_lines)
            ).otherwise(col("text")),
            "removed_runs": removed,
            "removed_lines": aggregate(
                removed,
                lit(0),
                lambda acc, run: acc + run.last_line - run.first_line + 1,
            ),
        }
    )


def _lines_with_context(documents: DataFrame, size: RunThreshold) -> DataFrame:
    """Return each non-blank line with context arrays ``numbers``, ``hashes`` and ``words``, and its ``centre`` index."""
    # Compute the key in a separate select. Alongside the generator, it would rehash the whole text for every line.
    keyed = documents.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed_line = btrim("line", lit(_INLINE_WHITESPACE))
    word_count = F.size(
        split(trimmed_line, f"[{_INLINE_WHITESPACE}]+", size.min_words)
    ).alias("word_count")
    hashed = lines.filter(col("line").rlike(f"[^{_INLINE_WHITESPACE}]")).select(
        "document", "number", xxhash64(trimmed_line).alias("fingerprint"), word_count
    )
    document_window = Window.partitionBy("document").orderBy("number")
    radius = size.min_lines - 1
    context_window = document_window.rowsBetween(-radius, radius)
    return (
        hashed.repartition("document")
        .distinct()
        .select(
            "document",
            "number",
            "fingerprint",
            least(row_number().over(document_window) - 1, lit(radius)).alias("centre"),
            collect_list("number").over(context_window).alias("numbers"),
            collect_list("fingerprint").over(context_window).alias("hashes"),
            collect_list("word_count").over(context_window).alias("words"),
        )
    )


def _winnowing_windows(size: RunThreshold) -> Column:
    """Return the windows in which this line has the first minimum hash, as ``up`` and ``down`` line offsets."""
    offsets = (
        (up, down)
        for up in range(size.min_lines)
        for down in range(size.min_lines - up)
    )
    windows = array(
        *(struct(lit(up).alias("up"), lit(down).alias("down")) for up, down in offsets)
    )

    def selects_line(window: Column) -> Column:
        in_bounds = (window.up <= col("centre")) & (
            col("centre") + window.down < F.size("hashes")
        )
        hashes = _slice_context("hashes", window.up, window.down)
        is_minimum = array_position(hashes, array_min(hashes)) == window.up + 1
        return when(
            in_bounds, is_minimum & _meets_run_threshold(window.up, window.down, size)
        ).otherwise(False)

    return F.filter(windows, selects_line)


def _extend_matches(occurrences: DataFrame, size: RunThreshold) -> DataFrame:
    """Join each repeated fingerprint to its first occurrence and count the matching lines ``up`` and ``down``."""
    position = struct("document", "number")
    first_occurrence = F.min(struct(position.alias("place"), "centre", "hashes")).alias(
        "first"
    )
    repeated = (
        occurrences.groupBy("fingerprint")
        .agg(first_occurrence, F.count("*").alias("uses"))
        .filter("uses > 1")
    )

    def count_matching_lines(direction: int) -> Column:
        def is_mismatch(step: Column) -> Column:
            current_hash = get("hashes", col("centre") + direction * step)
            first_hash = get("first.hashes", col("first.centre") + direction * step)
            return coalesce(current_hash != first_hash, lit(True))

        return F.filter(sequence(lit(1), lit(size.min_lines)), is_mismatch)[0] - 1

    return join_skewed(occurrences, repeated, ["fingerprint"]).select(
        *occurrences.columns,
        (position != col("first.place")).alias("is_later"),
        count_matching_lines(-1).alias("up"),
        count_matching_lines(1).alias("down"),
    )


def _find_short_repeats(
    lines: DataFrame, long_runs: DataFrame, size: RunThreshold
) -> DataFrame:
    """Return all occurrences of each run below the threshold that has a duplicate outside ``long_runs``.

    The ``lacking`` column holds the number of words still needed to reach ``min_words``.
    """
    up = lit(0)
    down = col("down")
    lines_above = least("centre", lit(1))
    runs = lines.withColumn(
        "down", explode(lit(list(range(size.min_lines - 1))).cast("array<int>"))
    )
    in_bounds = col("centre") + down < F.size("hashes")
    can_reach_min_words = _count_words(lines_above, down + 1) >= size.min_words
    runs = runs.filter(
        in_bounds & (_count_words(up, down) < size.min_words) & can_reach_min_words
    ).select(
        "document",
        col("number").alias("first_line"),
        get("numbers", col("centre") + down).alias("last_line"),
        get("numbers", col("centre") - 1).alias("above"),
        get("numbers", col("centre") + down + 1).alias("below"),
        (size.min_words - _count_words(up, down)).alias("lacking"),
        xxhash64(_slice_context("hashes", up, down)).alias("run"),
    )
    runs = materialize(
        join_skewed(
            runs, runs.groupBy("run").count().filter("count > 1").select("run"), ["run"]
        )
    )
    removed_runs = long_runs.toDF("gone_in", "gone_from", "gone_to")
    joined = runs.join(
        removed_runs,
        expr("document = gone_in AND first_line >= gone_from AND last_line <= gone_to"),
        "left",
    )
    position = struct("document", "first_line")
    has_remaining_duplicate = F.max(when(isnull("gone_from"), position)) > F.min(
        position
    )
    return join_skewed(
        runs,
        joined.groupBy("run")
        .agg(has_remaining_duplicate.alias("stays"))
        .filter("stays"),
        ["run"],
    )


def _filter_runs_in_long_passages(
    documents: DataFrame, runs: DataFrame, size: RunThreshold
) -> DataFrame:
    """Keep the short ``runs`` that repeat an earlier passage when extended with enough words from adjacent lines."""
    run_struct = struct("first_line", "last_line", "above", "below", "lacking", "run")
    runs_by_document = materialize(
        runs.groupBy("document").agg(collect_list(run_struct).alias("runs"))
    )
    texts = documents.select(document_key().alias("document"), "text").join(
        runs_by_document, "document"
    )

    def add_adjacent_words(lines: Column) -> Column:
        def split_words(line_number: Column) -> Column:
            return coalesce(
                split(
                    btrim(get(lines, line_number), lit(_INLINE_WHITESPACE)),
                    f"[{_INLINE_WHITESPACE}]+",
                ),
                array(),
            )

        def enrich_run(run: Column) -> Column:
            return run.withField("above", reverse(split_words(run.above))).withField(
                "below", split_words(run.below)
            )

        return transform("runs", enrich_run)

    words_needed = col("lacking")
    words_above = col("from_above")
    enriched = texts.select(
        "document", inline(bind_once(split("text", "\n"), add_adjacent_words))
    )
    enriched = enriched.withColumns(
        {side: F.slice(side, 1, words_needed) for side in ("above", "below")}
    )
    extended = enriched.withColumn(
        "from_above", explode(sequence(words_needed - F.size("below"), F.size("above")))
    )
    passage_hash = xxhash64(
        "run",
        words_above,
        F.slice("above", 1, words_above),
        F.slice("below", 1, words_needed - words_above),
    )
    passages = materialize(
        extended.select(
            "document", "first_line", "last_line", passage_hash.alias("passage")
        )
    )

    position = struct("document", "first_line")
    first_occurrences = (
        passages.groupBy("passage")
        .agg(F.min(position).alias("first"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    duplicates = join_skewed(
        passages, materialize(first_occurrences), ["passage"]
    ).filter(position != col("first"))
    return materialize(
        duplicates.select("document", "first_line", "last_line").distinct()
    )


def _slice_context(column: str, up: Column, down: Column) -> Column:
    return F.slice(column, col("centre") - up + 1, up + down + 1)


def _count_words(up: Column, down: Column) -> Column:
    return aggregate(
        _slice_context("words", up, down), lit(0), lambda total, count: total + count
    )


def _meets_run_threshold(up: Column, down: Column, size: RunThreshold) -> Column:
    return (up + down + 1 >= size.min_lines) | (
        _count_words(up, down) >= size.min_words
    )


def _merge_matches_into_runs(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into runs."""
    document_window = Window.partitionBy("document").orderBy("first_line", "last_line")
    previous_end = F.max("last_line").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("starts_run", col("first_line") > previous_end + 1)
    with_run_ids = flagged.withColumn(
        "run", count_if("starts_run").over(document_window)
    )
    bounds = [
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    ]
    return with_run_ids.groupBy("document", "run").agg(*bounds).drop("run")
