"""Tests for tiled connected-component labelling against a flood-fill reference implementation."""

import math
import random
import re
from collections import defaultdict

import pytest

from tallymill.operators.grid import label_regions
from tallymill.plans.cases.queries import case_hotspots
from tests.comparing import assert_same_rows, collect_rows, run_sql


def flood_fill(cells) -> dict:
    """Map each cell to the smallest cell in its 8-connected region."""
    labels = {}
    for seed in sorted(cells):
        stack = [seed]
        while stack:
            row, column = cell = stack.pop()
            if cell in cells and cell not in labels:
                labels[cell] = seed
                stack += [
                    (row + d_row, column + d_col)
                    for d_row in (-1, 0, 1)
                    for d_col in (-1, 0, 1)
                ]
    return labels


def generate_random_cells(density: float) -> set:
    rng = random.Random(3)
    return {
        (row, column)
        for row in range(50)
        for column in range(50)
        if rng.random() < density
    }


SHAPES = {
    "many small regions": generate_random_cells(0.2),
    "barely connected": generate_random_cells(0.41),
    "snake": {(row, column) for row in range(0, 50, 2) for column in range(50)}
    | {(row, 49 if row % 4 == 1 else 0) for row in range(1, 49, 2)},
    "diagonals through tile corners": {(n, n) for n in range(20)}
    | {(n, 47 - n) for n in range(48)},
    "opposite edges": {(0, 49), (1, 0), (49, 49)},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_merges_regions_across_tile_boundaries_at_every_level(frame, shape):
    cells = SHAPES[shape]
    labelled_df = label_regions(
        frame("row int, column int", list(cells)), extent=50, tile=4, growth=3
    )
    assert_same_rows(
        labelled_df, [(*cell, *label) for cell, label in flood_fill(cells).items()]
    )


def test_case_hotspots_match_flood_fill(spark, data_dir):
    def parse_coordinate(text, max_degrees):
        is_number = text and re.fullmatch(r"\s*[+-]?\d+\.?\d*\s*", text)
        return float(text) if is_number and abs(float(text)) <= max_degrees else None

    counts_by_cell = defaultdict(list)
    reports = run_sql(
        "SELECT latitude, longitude, confirmed FROM case_reports", data_dir
    )
    for latitude, longitude, confirmed in collect_rows(reports):
        coordinates = parse_coordinate(latitude, 90), parse_coordinate(longitude, 180)
        if None not in coordinates:
            is_integer = confirmed and re.fullmatch(r"\s*[+-]?[0-9]+\s*", confirmed)
            count = (
                int(confirmed) if is_integer and abs(int(confirmed)) < 2**31 else None
            )
            counts_by_cell[
                tuple(math.floor(angle * 64) for angle in coordinates)
            ].append(count)

    cells_by_label = defaultdict(list)
    for cell, label in flood_fill(set(counts_by_cell)).items():
        cells_by_label[label].append(cell)
    expected = []
    for label, cells in cells_by_label.items():
        counts = [count for cell in cells for count in counts_by_cell[cell]]
        valid_counts = [count for count in counts if count is not None]
        expected.append(
            (
                *label,
                len(cells),
                len(counts),
                sum(valid_counts) if valid_counts else None,
            )
        )
    assert_same_rows(case_hotspots(spark, data_dir), expected)
