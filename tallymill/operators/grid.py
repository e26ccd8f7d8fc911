"""Connected-component labelling of occupied cells on a square grid.

Label propagation takes one shuffle per step, and a region can be thousands of steps long. Instead,
each square tile is labelled independently in one task. Regions can only extend across a tile's
boundary, so only boundary cells are passed to the next level, where tiles are `growth` times
wider. The number of levels and the task size depend only on the grid, not on the data.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import LongType, StructField, StructType

from tallymill.storage import checkpoint_dataframe

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell's ID is row * _STRIDE + column, so IDs sort in row-major order.
_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _STRIDE - 1, _STRIDE, _STRIDE + 1)


def label_regions(
    cells: DataFrame, extent: int, tile: int = 128, growth: int = 16
) -> DataFrame:
    """Add `region_row` and `region_column`: the first cell of each cell's region in row-major order.

    `cells` has one row per occupied cell, with `row` and `column` from 0 to `extent - 1`. Cells
    that share a side or a corner are connected (8-connectivity).
    """
    if tile < 1 or growth < 2:
        raise ValueError(
            "tiles need at least one cell and must at least double per level"
        )
    cell_id = col("row").cast("bigint") * _STRIDE + col("column")
    labelled = _merge_components(
        cells.withColumn("piece", cell_id), extent, tile, growth
    )
    return labelled.select(
        *cells.columns,
        expr(f"region div {_STRIDE}").cast("int").alias("region_row"),
        (col("region") % _STRIDE).cast("int").alias("region_column"),
    )


def _merge_components(
    cells: DataFrame, extent: int, tile: int, growth: int
) -> DataFrame:
    """Add `region`, the smallest component label (`piece`) connected to each cell's component."""
    schema = StructType([*cells.schema, StructField("region", LongType())])
    tiles = cells.groupBy(expr(f"`row` div {tile}"), expr(f"`column` div {tile}"))
    labelled = tiles.applyInArrow(_label_tile, schema)
    if tile >= extent:
        return labelled

    labelled = checkpoint_dataframe(labelled)
    is_boundary = (col("row") % tile).isin(0, tile - 1) | (col("column") % tile).isin(
        0, tile - 1
    )
    boundary_cells = labelled.filter(is_boundary).select(
        "row", "column", col("region").alias("piece")
    )
    label_mapping = (
        _merge_components(boundary_cells, extent, tile * growth, growth)
        .filter(col("piece") != col("region"))
        .select(col("piece").alias("region"), col("region").alias("merged"))
        .distinct()
    )
    return labelled.join(label_mapping, "region", "left").select(
        *cells.columns, coalesce("merged", "region").alias("region")
    )


def _label_tile(cells: pa.Table) -> pa.Table:
    """Label each cell in a tile with the smallest `piece` in its connected component, using union-find."""
    cells = cells.sort_by([("row", "ascending"), ("column", "ascending")])
    cell_ids = (
        cells["row"].to_numpy().astype(np.int64) * _STRIDE + cells["column"].to_numpy()
    )
    labels, label_indices = np.unique(cells["piece"].to_numpy(), return_inverse=True)

    neighbour_ids = cell_ids[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    neighbour_indices = np.searchsorted(cell_ids, neighbour_ids).clip(
        max=len(cell_ids) - 1
    )
    is_occupied = cell_ids[neighbour_indices] == neighbour_ids
    src = label_indices[is_occupied.nonzero()[0]]
    dst = label_indices[neighbour_indices[is_occupied]]

    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return cells.append_column("region", pa.array(labels[root[label_indices]]))
