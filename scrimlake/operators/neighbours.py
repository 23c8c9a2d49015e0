"""Approximate nearest neighbour search within groups of any size, with cost linear in the row count.

Points are sorted along a space-filling (Z-order) curve and split into blocks of bounded size,
and each block is searched exhaustively. To recover neighbours that fall into different blocks,
the search uses several curves, each with its own random rotation and shift. All groups use the
same code path; the result is exact for a group that fits in one block.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.operators.joins import lookup
from scrimlake.operators.ordering import POSITION, with_position
from scrimlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

BLOCK_POINTS = 1024
NUM_CURVES = 12


def find_nearest_neighbours(
    points: DataFrame,
    group: Sequence[str],
    id_column: str,
    k: int,
    block_points: int = BLOCK_POINTS,
    num_curves: int = NUM_CURVES,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours of each point in its group: neighbour_no, neighbour, distance.

    `points` must have a standardised array column `vector` and an `id_column` that is unique per group;
    it is evaluated several times. Distances are exact and Euclidean, with ties broken by id.
    Larger blocks and more curves improve recall at a higher cost.
    """
    if num_curves < 1 or block_points < 2 * (k + 1):
        raise ValueError(
            "there must be a curve, and half a block must hold a point with all its neighbours"
        )
    blocks_df = _assign_curve_blocks(points, group, id_column, block_points, num_curves)
    pair_schema = points.select(
        *group, id_column, *alias_columns(neighbour=id_column, distance=F.lit(0.0))
    ).schema
    by_block = blocks_df.groupBy(*group, "curve", "block")
    candidates_df = by_block.applyInPandas(
        lambda block: _find_neighbours_in_block(block, group, id_column, k), pair_schema
    )
    # A point has at most `k` candidates from each curve.
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    return (
        candidates_df.groupBy(*group, id_column)
        .agg(top_k.alias("best"))
        .select(id_column, *group, F.posexplode("best").alias("index", "pair"))
        .select(
            id_column,
            *group,
            (F.col("index") + 1).alias("neighbour_no"),
            "pair.neighbour",
            "pair.distance"
        )
    )


def _assign_curve_blocks(
    points: DataFrame,
    group: Sequence[str],
    id_column: str,
    block_points: int,
    num_curves: int,
) -> DataFrame:
    """Return one row per point and `curve` with its assigned `block`; a group's blocks are evenly sized."""
    codes = F.pandas_udf(
        lambda vectors: _compute_curve_codes(vectors, num_curves), "array<binary>"
    )("vector")
    encoded_df = points.select("*", F.posexplode(codes).alias("curve", "code"))
    sorted_df = with_position(encoded_df, [*group, "curve", "code", id_column])
    group_stats_df = sorted_df.groupBy(*group).agg(
        *alias_columns(
            start=F.min(POSITION), group_size=F.count_if(F.col("curve") == 0)
        )
    )
    group_size = F.col("group_size")
    curve_position = (F.col(POSITION) - F.col("start")) % group_size
    block_id = F.floor(curve_position / group_size * F.ceil(group_size / block_points))
    return lookup(sorted_df, group_stats_df, group).select(
        *group, id_column, "vector", "curve", block_id.alias("block")
    )


def _compute_curve_codes(vectors: pd.Series, num_curves: int) -> pd.Series:
    """Compute each vector's Z-order code on every curve."""
    if vectors.empty:
        return vectors
    points = np.stack(vectors.to_numpy())
    codes_by_curve = [
        _encode_z_order(points, np.random.default_rng(curve))
        for curve in range(num_curves)
    ]
    return pd.Series([list(codes) for codes in zip(*codes_by_curve)])


def _encode_z_order(points: np.ndarray, rng: np.random.Generator) -> list[bytes]:
    """Randomly rotate and shift the points, then interleave their coordinate bits, most significant first.

    Using 32 bits per coordinate preserves spatial ordering even for near-duplicates in a tight cluster.
    """
    num_points, dimensions = points.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    transformed = np.einsum("pd,de->pe", points, rotation) + rng.normal(
        scale=0.5, size=dimensions
    )
    # tanh maps normally distributed coordinates roughly uniformly onto the grid.
    cells = ((np.tanh(0.8 * transformed) + 1) / 2 * (2**32 - 1)).astype(
        ">u4", order="C"
    )
    bits = np.unpackbits(cells.view(np.uint8)).reshape(num_points, dimensions, 32)
    return [
        code.tobytes()
        for code in np.packbits(bits.transpose(0, 2, 1).reshape(num_points, -1), axis=1)
    ]


def _find_neighbours_in_block(
    block: pd.DataFrame, group: Sequence[str], id_column: str, k: int
) -> pd.DataFrame:
    """Find up to `k` exact nearest neighbours of each point within one block, excluding the point itself."""
    block = block.sort_values(id_column, ignore_index=True)
    squared_distances = np.zeros((len(block), len(block)))
    diffs = np.empty_like(squared_distances)
    for coordinate in np.stack(block["vector"].to_numpy(), axis=1):
        np.subtract.outer(coordinate, coordinate, out=diffs)
        squared_distances += np.square(diffs, out=diffs)
    row_indices = np.arange(len(block))
    nearest, results = row_indices, []
    for _ in range(min(k, len(block) - 1)):
        squared_distances[row_indices, nearest] = np.inf
        nearest = squared_distances.argmin(axis=1)
        neighbour_columns = {
            "neighbour": block[id_column].to_numpy()[nearest],
            "distance": np.sqrt(squared_distances[row_indices, nearest]),
        }
        results.append(block[[*group, id_column]].assign(**neighbour_columns))
    return pd.concat(results) if results else pd.DataFrame()
