"""Mix sources to target weights using balanced sampling (the cube method of Deville and Tillé, 2004).

A source upsampled to 1.3 times its word count includes each document once, and again with probability
0.3. Sampling the second copies independently would miss the target by whole long documents. Instead, the
inclusion probabilities follow a random walk that preserves the expected word and document counts, until
all but two reach 0 or 1. A source's blocks are sampled in parallel, and their undecided documents are
merged for the next round. Only the last two documents of a source are rounded.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.columns import (
    wrap_row,
    document_key,
    unwrap_row,
    text_or_empty,
    word_count,
)
from tallymill.llm.spreading import salted_join, with_prefix_sums
from tallymill.storage import materialize_table

Weights = Sequence[float] | Mapping[str | None, float]

# Number of initial flight-phase steps that balance the longest undecided document against all the
# others, so that only short documents are left for rounding.
_LEADING_STEPS = 256
_DECIDED_WITHIN = 1e-9
_ROWS_AT_A_TIME = 100_000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Compute how many times each document in `docs` (`doc_id`, `text`, `source`) appears in the mix.

    `weights` maps sources to weights, defaulting to 0. A list is instead cycled over the sources in
    code point order. The budget, `budget_share` times the total word count, is allocated by weight.
    Each source is capped at `max_repeats` times its word count, and the excess is redistributed.

    Returns one row per document with `unit` (its key), `doc_id`, `source`, `size` (word count of the
    full text), `rows`, its source's `source_size` and `target`, `copies` and `extra`. A null or empty
    text has size 0, and a null source is a separate source that sorts last. Rows with the same id, text
    and source are treated as one document and counted in `rows`: each is included `copies` times, and
    `extra` of them once more. The result depends on `seed`, but not on partitioning or other columns.
    Empty input gives empty output.
    """
    if (
        block_size < 4
        or max_repeats != int(max_repeats)
        or min(budget_share, max_repeats) < 0
    ):
        raise ValueError(
            "expected block_size >= 4, budget_share >= 0 and a whole max_repeats >= 0"
        )
    doc_sizes = docs.select(
        _sampling_unit_key().alias("unit"),
        word_count(text_or_empty()).cast("long").alias("size"),
    )
    units = doc_sizes.groupBy("unit", "size").agg(count("*").alias("rows"))
    units = materialize_table(
        units.withColumn("source", col("unit.source")), "mix-units"
    )

    sources = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*").alias("count")
    )
    sources = materialize_table(_with_weights(sources, weights), "mix-sources")
    targets = sources.select(
        "source",
        "source_size",
        _target_word_count(sources, budget_share, max_repeats).alias("target"),
        ceil(col("count") / block_size).alias("blocks"),
    )
    # Sum expected copies over duplicate rows, so each document has at most one fractional probability.
    expected_copies = zeroifnull(try_divide("target", "source_size")) * col("rows")
    candidates = salted_join(
        units, targets, "source", "inner", counts=sources
    ).withColumns(
        {
            "certain": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
            "lot": xxhash64("unit", lit(seed)),
            "block": pmod(xxhash64("unit"), col("blocks")),
        }
    )
    total_copies = col("certain") + col("chance").cast("long")
    return _draw_balanced_sample(candidates, block_size).select(
        "unit",
        "unit.document.doc_id",
        "source",
        "size",
        "rows",
        "source_size",
        "target",
        floor(total_copies / col("rows")).cast("int").alias("copies"),
        (total_copies % col("rows")).alias("extra"),
    )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result to one row per original input row, each with its own `copies` count."""
    row_count = col("rows")
    chunk_start = col("first")
    chunks = plan.withColumn(
        "first", explode(sequence(lit(0), row_count - 1, lit(_ROWS_AT_A_TIME)))
    )
    row_index = explode(
        sequence(chunk_start, least(chunk_start + _ROWS_AT_A_TIME, row_count) - 1)
    )
    exploded = chunks.repartition("unit", "first").withColumn("turn", row_index)
    copies = col("copies") + (col("turn") < col("extra")).cast("int")
    return exploded.withColumn("copies", copies).drop("rows", "extra", "first", "turn")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` as specified by its `plan_mix` result, preserving all columns."""
    keyed = wrap_row(docs, unit=_sampling_unit_key())
    counts = plan.select("unit", col("rows").alias("count"))
    selected_units = plan.filter(col("copies") > 0).select("unit", "copies")
    selected_rows = salted_join(keyed, selected_units, "unit", "inner", counts)
    mixed = unwrap_row(
        selected_rows.withColumn("copy", explode(sequence(lit(1), "copies")))
    )

    extra_copies = plan.filter(col("extra") > 0).select("unit", "rows", "extra")
    if extra_copies.isEmpty():
        return mixed
    return mixed.union(
        unwrap_row(
            _select_extra_rows(
                salted_join(keyed, extra_copies, "unit", "inner", counts)
            )
        )
    )


def _select_extra_rows(duplicate_rows: DataFrame) -> DataFrame:
    """Select `extra` rows per `unit`. Its row indices are consecutive, hence distinct modulo `rows`."""
    with_ids = duplicate_rows.withColumn("number", monotonically_increasing_id())
    indexed = with_prefix_sums(
        materialize_table(with_ids, "equal-rows"), ["unit", "number"], turn=lit(1)
    )
    return indexed.filter(col("turn") % col("rows") < col("extra"))


def _sampling_unit_key() -> Column:
    return struct(document_key().alias("document"), "source")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("expected at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    return ranked.withColumn(
        "weight", lit(values)[(col("rank") % len(values)).cast("int")]
    )


def _target_word_count(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> Column:
    """Allocate the word budget by weighted water-filling, redistributing the excess of capped sources."""
    word_cap = (col("source_size") * max_repeats).cast("double")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = word_cap <= col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, word_cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(word_cap, col("weight") * words_per_weight)
        words_per_weight = max(
            words_per_weight,
            (total_words * budget_share - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _draw_balanced_sample(candidates: DataFrame, block_size: int) -> DataFrame:
    """Resolve every `chance` to 0 or 1, recursively merging undecided units into fewer blocks."""
    sampled = candidates.groupBy("source", "block").applyInArrow(
        _sample_block, candidates.schema
    )
    sampled = materialize_table(sampled, "mix-walk")
    is_undecided = ~col("chance").isin(0.0, 1.0)
    if sampled.filter(is_undecided).isEmpty():
        return sampled
    fan_in = block_size // 2
    merged_blocks = {
        "block": floor(col("block") / fan_in),
        "blocks": ceil(col("blocks") / fan_in),
    }
    return sampled.filter(~is_undecided).union(
        _draw_balanced_sample(
            sampled.filter(is_undecided).withColumns(merged_blocks), block_size
        )
    )


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("lot", "ascending")])
    balancing_vars = np.column_stack([block["size"].to_numpy(), np.ones(len(block))])
    rng = np.random.default_rng(
        block["lot"][0].as_py() % 2**64 + block["blocks"][0].as_py()
    )
    chance = run_flight_phase(block["chance"].to_numpy(), balancing_vars, rng)
    if block["blocks"][0].as_py() == 1:
        chance = run_landing_phase(chance, balancing_vars)
    column_index = block.schema.get_field_index("chance")
    return block.set_column(
        column_index, block.schema.field(column_index), pa.array(chance)
    )


def run_flight_phase(
    chance: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the random walk until at most one inclusion probability per balancing variable is fractional.

    Preserves `chance @ balancing_vars` and the expected value of each probability in `chance`.
    """
    chance = chance.copy()
    num_constraints = balancing_vars.shape[1]
    for step in itertools.count():
        undecided = np.flatnonzero((chance > 0) & (chance < 1))
        if len(undecided) <= num_constraints:
            return chance
        # Update each row of `groups` independently, along a direction in the null space of its constraints.
        group_size = len(undecided) if step < _LEADING_STEPS else num_constraints + 1
        groups = undecided[: len(undecided) // group_size * group_size].reshape(
            -1, group_size
        )
        raw_direction = rng.normal(0, 1e-4, (*groups.shape, 1))
        raw_direction[:, 0] = 1
        basis, _ = np.linalg.qr(balancing_vars[groups])
        direction = (raw_direction - basis @ (basis.swapaxes(1, 2) @ raw_direction))[
            ..., 0
        ]

        current = chance[groups]
        is_positive = direction > 0
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(is_positive, 1 - current, current) / np.abs(direction)
            ).min(axis=1, keepdims=True)
            max_backward = (
                np.where(is_positive, current, 1 - current) / np.abs(direction)
            ).min(axis=1, keepdims=True)
        is_forward = (
            rng.random(max_forward.shape) * (max_forward + max_backward) < max_backward
        )
        updated = current + np.where(is_forward, max_forward, -max_backward) * direction
        chance[groups] = np.where(
            np.abs(updated - updated.round()) < _DECIDED_WITHIN, updated > 0.5, updated
        )


def run_landing_phase(chance: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities, minimising the error in each balancing total in column order."""
    chance, undecided = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))

    def balancing_errors(outcome: tuple) -> list[float]:
        return (
            np.abs((outcome - chance[undecided]) @ balancing_vars[undecided])
            .round(6)
            .tolist()
        )

    chance[undecided] = min(
        itertools.product((0.0, 1.0), repeat=len(undecided)), key=balancing_errors
    )
    return chance
