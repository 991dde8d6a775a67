"""Blocked pairwise work between two keyed tables.

Exact scoring of every (left, right) pair, as nearest-neighbour search and the
listener-by-track products need, is done block by block: each side is split
into hash blocks of bounded size, every left block meets every right block in
one co-grouped task, and the task works on the two blocks as dense NumPy
matrices.  Spark shuffles the blocks; no side is collected to the driver, and
no group ever holds more than one block of each side.  Replication is the
number of blocks on the other side, so block sizes are chosen from row counts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ordering import RANK_DIGITS

LEFT_BLOCK = "_lb"
RIGHT_BLOCK = "_rb"

# Rows per block: a block of 4096 vectors of 32 doubles is 1 MiB, and one pair of
# blocks is a 4096 x 4096 product (128 MiB as float64) at most.
DEFAULT_BLOCK_ROWS = 4096


# Blocks of work whose result is every pair: a task then makes a million rows.
PAIR_BLOCK_ROWS = 1024

# Smallest block worth a task of its own: below this, splitting only adds overhead.
MIN_BLOCK_ROWS = 256


def block_count(rows: int, block_rows: int = DEFAULT_BLOCK_ROWS, parallelism: int = 1) -> int:
    """Blocks for ``rows`` rows: at most ``block_rows`` per block, and up to
    ``parallelism`` blocks while each still holds ``MIN_BLOCK_ROWS`` rows."""
    by_size = math.ceil(rows / block_rows)
    by_tasks = min(parallelism, math.ceil(rows / MIN_BLOCK_ROWS))
    return max(1, by_size, by_tasks)


def _hash_block(key: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")


def block_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_blocks: int, right_blocks: int, fn, schema: str) -> DataFrame:
    """Co-group every left block with every right block and apply ``fn(left_pdf, right_pdf)``."""
    lhs = (left.withColumn(LEFT_BLOCK, _hash_block(left_key, left_blocks))
           .withColumn(RIGHT_BLOCK, F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1)))))
    rhs = (right.withColumn(RIGHT_BLOCK, _hash_block(right_key, right_blocks))
           .withColumn(LEFT_BLOCK, F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1)))))
    return (lhs.groupBy(LEFT_BLOCK, RIGHT_BLOCK)
            .cogroup(rhs.groupBy(LEFT_BLOCK, RIGHT_BLOCK))
            .applyInPandas(fn, schema))


def matrix(series) -> np.ndarray:
    """Stack a pandas column of equal-length arrays into a float64 matrix."""
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero (cosine 0 with anything)."""
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    out = np.zeros_like(m)
    nz = norms[:, 0] > 0
    out[nz] = m[nz] / norms[nz]
    return out


def top_candidates_rows(scores: np.ndarray, ks: np.ndarray, ids: np.ndarray, slack: float = 2e-9):
    """Row and column indices of each row's top ``ks[row]`` entries.

    Scores count as the final ranking counts them, rounded to nine places; equal
    ones go by ascending id, so a row full of ties still yields ``ks[row]``
    entries.  One partial sort per row finds the k-th largest score, and only
    what lies within ``slack`` of it or above is ordered.  Rows with ``k <= 0``
    keep nothing.
    """
    n_rows, n_cols = scores.shape
    if n_rows == 0 or n_cols == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    ks = np.minimum(np.asarray(ks, dtype=np.int64), n_cols)
    kmax = int(ks.max(initial=0))
    if kmax <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    finite = np.where(np.isfinite(scores), scores, -np.inf)
    if kmax < n_cols:
        part = -np.partition(-finite, kmax - 1, axis=1)[:, :kmax]
        part = -np.sort(-part, axis=1)
    else:
        part = -np.sort(-finite, axis=1)
    kth = part[np.arange(n_rows), np.maximum(ks, 1) - 1]
    keep = (finite >= (kth - slack)[:, None]) & (ks > 0)[:, None] & np.isfinite(finite)
    rows, cols = np.nonzero(keep)
    place = np.unique(ids.astype(str), return_inverse=True)[1]
    order = np.lexsort((place[cols], -np.round(finite[rows, cols], RANK_DIGITS), rows))
    rows, cols = rows[order], cols[order]
    within = np.arange(len(rows)) - np.searchsorted(rows, rows) < ks[rows]
    return rows[within], cols[within]
