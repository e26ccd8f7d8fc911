"""Packing preserves all tokens, respects sequence capacity, and beats best-fit decreasing where possible."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.encoding import get_tokenizer_path
from tallymill.llm.packing import (
    GeneticPacker,
    EvolutionConfig,
    assemble_sequences,
    migrate,
    pack,
    tokenize_into_pieces,
)
from tests.comparing import assert_same_rows
from tests.llm.test_tokens import plain_ids
from tests.llm.texts import assert_extra_columns_preserved, records, read_table_rows

# These fill 18 sequences of 100 exactly (51 + 26 + 23 and 27 + 27 + 23 + 23). Best-fit decreasing needs 22.
ADVERSARIAL_LENGTHS = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 24


def reference_chunks(docs: list[tuple], capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk), np.array(chunk, "<u4").tobytes())
        for doc_id, text in docs
        for ids in [[*plain_ids(text), 1]]
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by a global best-fit decreasing packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    return len(free_space)


def validate_and_count_sequences(packed: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: (piece["offset"], piece["length"])):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_crossover_produces_valid_packings():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 101, 200)
    packer = GeneticPacker(lengths, 100, rng)
    recipient = np.arange(200)
    donor = packer.breed([], 1, 0)[0]
    for _ in range(200):
        recipient, donor = donor, packer.cross(recipient, donor)
        assert (
            np.bincount(donor).min() >= 1 and np.bincount(donor, lengths).max() <= 100
        )


def test_genetic_packing_beats_best_fit_decreasing(frame):
    pieces_df = frame("length int", [(length,) for length in ADVERSARIAL_LENGTHS])
    best_fit_df = pack(
        pieces_df, 100, EvolutionConfig(islands=1, epochs=1, population=1, children=0)
    )
    assert validate_and_count_sequences(records(best_fit_df), 100) == 22
    assert (
        validate_and_count_sequences(
            records(pack(pieces_df, 100, EvolutionConfig(children=150))), 100
        )
        <= 19
    )


def test_migration_copies_only_elite_to_next_island(frame):
    packings = [(0, 0, "best of 0"), (0, 1, "second of 0"), (2, 0, "best of 2")]
    migrated_df = migrate(
        frame("island int, rank int, name string", packings), islands=3
    )
    assert_same_rows(migrated_df, [*packings, (1, 0, "best of 0"), (0, 0, "best of 2")])


def test_fitter_migrant_survives_selection():
    three_piece_bins = np.arange(12)
    four_piece_bins = np.repeat(range(12, 18), 2)
    optimal = np.concatenate(
        [
            three_piece_bins,
            four_piece_bins,
            three_piece_bins,
            three_piece_bins,
            four_piece_bins,
        ]
    )
    packer = GeneticPacker(np.array(ADVERSARIAL_LENGTHS), 100, np.random.default_rng(0))
    population = packer.breed([], 4, 0)
    assert packer.breed([*population, optimal], 4, 5)[0] is optimal


def test_multi_pool_packing_of_duplicate_rows_is_complete_and_deterministic(spark):
    pieces_df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 40, id % 101) AS length"
    )
    first_run, second_run = (
        records(pack(pieces_df, 100, EvolutionConfig(pool_size=500, children=5)))
        for _ in range(2)
    )
    assert (
        sorted(map(str, first_run)) == sorted(map(str, second_run))
        and len(first_run) == 3_000
    )
    assert validate_and_count_sequences(first_run, 100) <= 1.01 * reference_best_fit(
        [p["length"] for p in first_run], 100
    )


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    packed = records(queries.packed_pieces(spark, sample_dir))
    expected = reference_chunks(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    actual = [tuple(piece.values())[:5] for piece in packed]
    assert_same_rows(actual, [(*piece[:4], zlib.crc32(piece[4])) for piece in expected])
    lower_bound = math.ceil(sum(piece[3] for piece in expected) / 4096)
    assert validate_and_count_sequences(packed, 4096) <= lower_bound + 1


def test_edge_case_rows_round_trip_through_packing(odd_docs, odd_rows):
    capacity = len(plain_ids(odd_rows[0][1]))
    pieces_df = tokenize_into_pieces(odd_docs, get_tokenizer_path(), capacity, end_id=1)
    expected = reference_chunks([row[:2] for row in odd_rows], capacity)
    assert_same_rows(pieces_df, expected)
    unpacked = [
        (doc_id, sequence["ids"][4 * start : 4 * end])
        for sequence in records(assemble_sequences(pack(pieces_df, capacity)))
        for doc_id, start, end in zip(
            sequence["doc_ids"],
            sequence["offsets"],
            [*sequence["offsets"][1:], capacity],
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_preserves_extra_columns(odd_docs):
    assert_extra_columns_preserved(
        records(pack(odd_docs.selectExpr("*", "3 AS length", "0 AS offset"), 10))
    )


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(Exception, match="length from 0 to 10"):
        pack(frame("length int", [(length,)]), 10)


def test_empty_input(no_docs):
    assert queries.build_packing_manifest(no_docs).isEmpty()
