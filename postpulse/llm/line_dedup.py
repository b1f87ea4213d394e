"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence.

Every distinct line gets an id. The suffixes of the documents' id sequences are ranked by prefix
doubling (Manber and Myers, 1993), with a shuffle per round. Fully compared suffixes drop out of
later rounds. The ranks from all rounds give the longest common prefix (LCP) of adjacent suffixes,
and the LCP intervals give each suffix the longest run it shares with an earlier one. Such a run is
maximal unless it is a suffix of the run that starts one line earlier.

A unique line can't be part of a repeat, so it terminates the preceding suffixes and starts none.
Identical suffixes share one suffix array entry, so very frequent lines don't cause skew.

A short run may repeat by chance, but not many times. A run's LCP interval is nested in that of its
first line, so the lines of a frequent run are frequent too, and per-line counts find them all.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    lead,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from postpulse.llm.documents import (
    DOC_KEY_COLS,
    WORD_PATTERN,
    join_on_doc_key,
    doc_key_columns,
    text_or_empty,
)
from postpulse.llm.lcp_intervals import compute_longest_previous_factors
from postpulse.llm.running import with_exclusive_prefix_sums
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import Scratch, store

END = -1


def _document_window() -> Window:
    return Window.partitionBy(*DOC_KEY_COLS).orderBy("position")


def _suffix_position() -> Column:
    """Return a suffix's start position as a struct that orders all lines in the corpus."""
    return struct(*DOC_KEY_COLS, "position")


def _ahead(column: str, offset: int) -> Column:
    """Return ``column`` from ``offset`` lines ahead, or null unless all lines up to it repeat."""
    is_contiguous = (
        lead("position", offset).over(_document_window()) == col("position") + offset
    )
    return when(is_contiguous, lead(column, offset).over(_document_window()))


def _find_duplicate_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the lines that occur more than once, with their ``line_id`` and number of ``copies``.

    ``number`` indexes all lines of a document and ``position`` only those containing a word. Lines
    are compared by 128-bit digest. ``stretch`` is the length of the enclosing run of consecutive
    duplicate lines, and ``lines`` is the length of the suffix that starts at this line.
    """
    lines = transform(
        split(text_or_empty(), "\n"),
        lambda line, i: struct(
            i.alias("number"),
            when(line.rlike(WORD_PATTERN), unhex(md5(line))).alias("digest"),
            F.length(line).alias("chars"),
        ),
    )
    non_blank_lines = F.filter(lines, lambda line: line["digest"].isNotNull())
    doc_lines_df = scratch.store(
        docs.select(*doc_key_columns(), non_blank_lines.alias("lines")).dropDuplicates(
            DOC_KEY_COLS
        )
    )
    lines_df = doc_lines_df.select(
        *DOC_KEY_COLS, posexplode("lines").alias("position", "line")
    )
    lines_df = lines_df.select(*DOC_KEY_COLS, "position", "line.*")
    duplicates_df = (
        lines_df.groupBy("digest").agg(count("*").alias("copies")).filter("copies > 1")
    )
    line_ids_df = scratch.store(
        duplicates_df.withColumn("line_id", monotonically_increasing_id())
    )
    run_window = Window.partitionBy(*DOC_KEY_COLS, "skipped")
    return scratch.store(
        lookup_join(lines_df, line_ids_df, "digest", "inner")
        .withColumn("skipped", col("position") - row_number().over(_document_window()))
        .withColumn("stretch", count("*").over(run_window))
        .withColumn("lines", F.max("position").over(run_window) - col("position") + 1)
        .drop("digest", "skipped")
    )


def rank_suffixes(
    lines_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the lines with their suffix sort key ``order``, and each round's rank table.

    Round k gives the first 2**k lines of a suffix a rank, ``name``, by sorting on the ranks of
    their ``front`` and ``back`` halves. ``order`` lists a suffix's ranks up to the first that
    covers all of it, so sorting by ``order`` sorts the suffixes.
    """
    ranked_df = lines_df.withColumns(
        {"name": col("line_id"), "order": array("line_id")}
    )
    finished_dfs, rank_tables = [], []
    max_run_length = lines_df.agg(F.max("stretch")).first()[0] or 1
    for half_length in (2**n for n in range((max_run_length - 1).bit_length())):
        finished_dfs.append(ranked_df.filter(col("stretch") <= half_length))
        has_back_half = col("lines") > half_length
        back_rank = when(
            has_back_half, lead("name", half_length).over(_document_window())
        ).otherwise(END)
        rank_pair = struct(col("name").alias("front"), back_rank.alias("back"))
        pending_df = ranked_df.filter(col("stretch") > half_length)
        pairs_df = scratch.store(
            pending_df.withColumn("halves", rank_pair).drop("name")
        )
        # The generated ids increase with the sort order; materializing them keeps them stable.
        sorted_pairs_df = (
            pairs_df.select("halves").distinct().orderBy("halves.front", "halves.back")
        )
        rank_tables.append(
            scratch.store(
                sorted_pairs_df.withColumn("name", monotonically_increasing_id())
            )
        )
        sort_key = when(has_back_half, array_append("order", col("name"))).otherwise(
            col("order")
        )
        reranked_df = lookup_join(pairs_df, rank_tables[-1], "halves", "inner").drop(
            "halves"
        )
        ranked_df = scratch.store(reranked_df.withColumn("order", sort_key))
    return reduce(DataFrame.unionByName, finished_dfs, ranked_df), rank_tables


def _compute_neighbour_lcp(
    neighbours_df: DataFrame, rank_tables: list[DataFrame]
) -> DataFrame:
    """Return ``index`` and the LCP, ``shared``, of adjacent suffixes.

    Each pair's ranks ``a`` and ``b`` first differ in ``round``. They are traced through earlier
    rounds, into the back halves if the front halves are equal and into the front halves otherwise.
    """
    pairs_df = neighbours_df.filter(col("a").isNotNull()).withColumn(
        "shared", lit(0).cast("long")
    )
    active_df = pairs_df.limit(0).drop("round")
    for round_number, ranks_df in reversed(list(enumerate(rank_tables, start=1))):
        active_df = active_df.unionByName(
            pairs_df.filter(col("round") == round_number).drop("round")
        )
        for side in "ab":
            halves_df = ranks_df.select("name", "halves.*").toDF(
                side, f"front_{side}", f"back_{side}"
            )
            active_df = active_df.join(halves_df, side, "left")
        fronts_match = col("front_a") == col("front_b")
        next_ranks = (
            expr(f"if(front_a = front_b, back_{s}, front_{s}) AS {s}") for s in "ab"
        )
        lcp = col("shared") + when(fronts_match, 2 ** (round_number - 1)).otherwise(0)
        active_df = active_df.select("index", *next_ranks, lcp.alias("shared"))
    # A suffix with no rank in that round has already ended, so the LCP is its full length.
    ended_df = neighbours_df.filter(col("a").isNull()).selectExpr(
        "index", "shiftleft(1L, round - 1)"
    )
    return active_df.select("index", "shared").union(ended_df)


def compute_lcp_array(
    suffix_array_df: DataFrame, rank_tables: list[DataFrame], scratch: Scratch
) -> DataFrame:
    """Return the suffix array entries with a nonzero LCP with the entry ``before`` or ``after``."""
    previous_df = suffix_array_df.selectExpr("index + 1 AS index", "order AS lower")
    ranks_match = zip_with("lower", "order", lambda a, b: a.eqNullSafe(b))
    neighbours_df = scratch.store(
        suffix_array_df.join(previous_df, "index")
        .withColumn("round", array_position(ranks_match, False).cast("int") - 1)
        .filter(col("round") > 0)
        .selectExpr(
            "index", "round", "get(lower, round) AS a", "get(order, round) AS b"
        )
    )
    pair_entries = array(
        expr("struct(index - 1 AS index, 0L AS before, shared AS after)"),
        expr("struct(index, shared AS before, 0L AS after)"),
    )
    grouped_entries = (
        _compute_neighbour_lcp(neighbours_df, rank_tables)
        .select(inline(pair_entries))
        .groupBy("index")
    )
    lcp_df = grouped_entries.agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return lcp_df.join(suffix_array_df.select("index", "first"), "index")


def compute_repeat_lengths(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each duplicate line with the ``length`` of the longest already seen run it starts."""
    suffixes_df, rank_tables = rank_suffixes(
        _find_duplicate_lines(docs, scratch), scratch
    )
    distinct_df = scratch.store(
        suffixes_df.groupBy("order").agg(F.min(_suffix_position()).alias("first"))
    )
    suffix_array_df = scratch.store(
        with_exclusive_prefix_sums(distinct_df, ["order"], {"index": lit(1)})
    )
    lpf_df = compute_longest_previous_factors(
        compute_lcp_array(suffix_array_df, rank_tables, scratch), scratch
    )
    entries_df = scratch.store(
        suffix_array_df.join(lpf_df, "index", "left").drop("index")
    )
    length = when(col("first") < _suffix_position(), col("lines")).otherwise(
        zeroifnull("length")
    )
    joined_df = lookup_join(suffixes_df, entries_df, "order", "inner")
    return joined_df.select(
        *DOC_KEY_COLS, "position", "number", "chars", "copies", length.alias("length")
    )


def find_duplicate_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 40, min_copies: int = 5
) -> DataFrame:
    """Return ``DOC_KEY_COLS`` and ``runs``, the line ranges (``first``, ``last``) to delete.

    Overlapping or adjacent maximal runs are merged into one range.
    """
    with Scratch(docs.sparkSession) as scratch:
        length = col("length")
        char_counts = (
            when(length > n, _ahead("chars", n)).otherwise(0) for n in range(min_lines)
        )
        is_long = (length >= min_lines) | (sum(char_counts) >= min_chars)
        is_frequent = (length > 0) & (col("copies") >= min_copies)
        run_end = col("position") + when(is_long, length).when(is_frequent, 1)

        cumulative_window = _document_window().rowsBetween(Window.unboundedPreceding, 0)
        repeats_df = compute_repeat_lengths(docs, scratch).withColumn("end", run_end)
        run_id = col("position") - row_number().over(_document_window())
        run_bounds = struct(
            F.min("number").alias("first"), F.max("number").alias("last")
        )
        runs_df = (
            repeats_df.withColumn("reach", F.max("end").over(cumulative_window))
            .filter(col("position") < col("reach"))
            .withColumn("stretch", run_id)
            .groupBy(*DOC_KEY_COLS, "stretch")
            .agg(run_bounds.alias("run"))
        )
        return store(
            runs_df.groupBy(*DOC_KEY_COLS).agg(
                sort_array(collect_list("run")).alias("runs")
            )
        )


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 40, min_copies: int = 5
) -> DataFrame:
    """Deduplicate lines in ``text``, adding the deleted ``runs`` and line count ``n_removed``.

    A run of consecutive lines is deleted if the same run starts earlier, in this or a preceding
    document, and it has at least ``min_lines`` lines, ``min_chars`` characters or ``min_copies``
    occurrences in the corpus. Runs are evaluated against the original input. Lines are split on
    line feeds and numbered from 0; blank lines are ignored in matching and removed only from
    inside a deleted run. All rows are returned, and a text without deletions, including null, is
    unchanged. Rows with the same id and text count as one document, and different texts with the
    same id are ordered by hash.
    """
    joined_df = join_on_doc_key(
        docs, find_duplicate_runs(docs, min_lines, min_chars, min_copies), "left"
    )
    runs = coalesce("runs", array())
    text = col("document.text")
    segment_starts = concat(array(lit(0)), transform(runs, lambda run: run["last"] + 1))
    segment_ends = concat(runs["first"], array(lit(2**30)))

    def remove_runs(lines: Column) -> Column:
        retained_segments = zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return array_join(flatten(retained_segments), "\n")

    cleaned_text = transform(array(split(text, "\n")), remove_runs)[0]
    new_text = when(size(runs) > 0, cleaned_text).otherwise(text)
    document = (
        col("document").dropFields("runs", "n_removed").withField("text", new_text)
    )
    num_removed = aggregate(
        runs, lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return joined_df.select(
        document.alias("document"),
        runs.alias("runs"),
        num_removed.cast("long").alias("n_removed"),
    ).select("document.*", "runs", "n_removed")
