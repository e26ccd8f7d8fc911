"""Remove duplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run qualifies once it has `min_lines` lines or `min_words` words. The shortest qualifying run starting
at each line is a window, and its minimum line hash is a fingerprint. The choice depends only on the
window, so two occurrences of a run always share a fingerprint. Only positions with a repeated
fingerprint are kept as candidates. These are extended in both directions, and each extension is compared
with its first occurrence rather than pairwise, so the cost stays linear in the number of occurrences
even for a line shared by a third of the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.columns import (
    wrap_row,
    document_key,
    let,
    unwrap_row,
    text_or_empty,
    word_count,
)
from tallymill.llm.spreading import salted_join
from tallymill.storage import materialize_table

_WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class _RunThreshold:
    min_lines: int
    min_words: int

    @property
    def reach(self) -> int:
        """Maximum number of lines an extension adds; at least one, to span blank lines within a run."""
        return max(self.min_lines - 1, 1)

    def counts(self, run: Column) -> Column:
        return (size(run) >= self.min_lines) | (_count_words(run) >= self.min_words)


def remove_duplicate_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from `docs`, keeping the first occurrence of each.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the text. Lines are split on
    line feeds, trimmed of whitespace and compared by a 64-bit hash. Blank lines don't interrupt a
    run, and are removed with it if they fall inside it.

    Returns every row with all its columns, the updated `text` and `deleted_lines`, the zero-based
    numbers of the removed lines. Texts without duplicates, including null and empty ones, are
    unchanged. Rows with the same id and text are treated as one document and get the same result.
    Empty input gives empty output.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("expected min_lines and min_words of at least 1")
    threshold = _RunThreshold(min_lines, min_words)
    winnowed = let(
        _non_blank_lines(text_or_empty()),
        lambda lines: struct(
            lines.alias("lines"), _winnow(lines, threshold).alias("minima")
        ),
    )
    hashed = docs.select(document_key().alias("document"), winnowed.alias("winnowed"))
    hashed = materialize_table(hashed.select("document", "winnowed.*"), "line-hashes")

    duplicate_runs = _find_duplicate_runs(
        _expand_to_runs(_find_shared_positions(hashed), threshold)
    )
    duplicate_lines = duplicate_runs.select(
        "document", explode(sequence("first_line", "last_line")).alias("line")
    )
    deletions = duplicate_lines.groupBy("document").agg(
        sort_array(collect_set("line")).alias("deleted")
    )

    keyed = wrap_row(docs, document=document_key())
    with_deletions = salted_join(
        keyed, deletions, "document", counts=hashed.groupBy("document").count()
    )
    text = col("row.text")
    deleted = col("deleted")
    return unwrap_row(
        with_deletions,
        text=when(deleted.isNull(), text).otherwise(_remove_lines(text, deleted)),
        deleted_lines=coalesce(deleted, array()),
    )


def _non_blank_lines(text: Column) -> Column:
    lines = transform(
        split(text, "\n"),
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(btrim(line, lit(_WHITESPACE))).alias("hash"),
            word_count(line).alias("words"),
        ),
    )
    return F.filter(lines, lambda line: line["words"] > 0)


def _count_words(run: Column) -> Column:
    return aggregate(run, lit(0), lambda acc, line: acc + line["words"])


def _winnow(lines: Column, threshold: _RunThreshold) -> Column:
    """Return the indices of the fingerprints in `lines`, taking the first minimum in a window on ties."""

    def min_hash_offset(run: Column) -> Column:
        return when(
            threshold.counts(run),
            array_position(run["hash"], array_min(run["hash"])) - 1,
        )

    def fingerprint_index(_: Column, start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, length)
            for length in range(1, threshold.min_lines + 1)
        )
        return start + coalesce(*(let(run, min_hash_offset) for run in runs)).cast(
            "int"
        )

    return array_distinct(array_compact(transform(lines, fingerprint_index)))


def _find_shared_positions(hashed: DataFrame) -> DataFrame:
    """Return documents with repeated fingerprints: their `lines` and the `shared` fingerprint indices."""

    def to_position_struct(index: Column) -> Column:
        return struct(
            col("lines")[index]["hash"].alias("fingerprint"), index.alias("index")
        )

    positions = hashed.select(
        "document", inline(transform("minima", to_position_struct))
    )
    repeated = positions.groupBy("fingerprint").count().filter(col("count") > 1)
    repeated = materialize_table(repeated, "shared-fingerprints")
    matched = salted_join(
        positions, repeated.drop("count"), "fingerprint", "left_semi", counts=repeated
    )
    per_document = matched.groupBy("document").agg(collect_set("index").alias("shared"))
    return (
        hashed.drop("minima")
        .dropDuplicates(["document"])
        .join(per_document, "document")
    )


def _expand_to_runs(docs: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return the qualifying runs that extend each shared position by up to `threshold.reach` lines.

    Longer duplicates are covered by a chain of these runs, since every window contains a fingerprint.
    """

    def to_run_struct(run: Column) -> Column:
        run_key = struct(
            xxhash64(run["hash"]).alias("hash"), _count_words(run).alias("words")
        )
        return struct(
            run_key.alias("run"),
            element_at(run, 1)["number"].alias("first_line"),
            element_at(run, -1)["number"].alias("last_line"),
        )

    def build_runs(length: int) -> Column:
        candidates = flatten(
            transform("shared", lambda index: sequence(index - length + 1, index))
        )
        starts = F.filter(
            array_distinct(candidates),
            lambda start: start.between(0, size("lines") - length),
        )
        return transform(starts, lambda start: F.slice("lines", start + 1, length))

    extensions = concat(
        *(build_runs(1 + extra_lines) for extra_lines in range(threshold.reach + 1))
    )
    runs = transform(F.filter(extensions, threshold.counts), to_run_struct)
    return materialize_table(docs.select("document", inline(runs)), "extended-runs")


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    position = struct("document", "first_line")
    first_occurrences = runs.groupBy("run").agg(
        F.min(position).alias("origin"), count("*").alias("count")
    )
    first_occurrences = materialize_table(
        first_occurrences.filter(col("count") > 1), "run-origins"
    )
    joined = salted_join(
        runs, first_occurrences.drop("count"), "run", "inner", counts=first_occurrences
    )
    return joined.filter(position != col("origin"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`. `line_numbers` must be zero-based and sorted."""

    def retained_segments(lines: Column) -> Column:
        return zip_with(
            array_prepend(line_numbers, -1),
            array_append(line_numbers, size(lines)),
            lambda left, right: F.slice(lines, left + 2, right - left - 1),
        )

    return array_join(flatten(let(split(text, "\n"), retained_segments)), "\n")
