"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart, and no projection onto orthogonal
axes moves them further apart. So vectors are sorted by the cells that they fall
into on the leading principal axes, the sorted sequence is cut into intervals, and
intervals are joined from the whole sequence down to blocks. Pairs of intervals whose
boxes lie too far apart are left out with all that they hold.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.components import cluster, components, links, whole_groups
from cadenza.llm.order import ranked
from cadenza.session import ensure_checkpoint_dir

SIMILARITY = 0.98
AXES = 8
#: Vectors of a block, blocks or intervals of the next larger interval, and vectors compared at once inside a task.
BLOCK, FAN, TILE = 2048, 16, 256
#: Room for rounding in distances.
SLACK = 1e-6


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length of vector: row numbers, and the rows as doubles. Leaves out what has no direction."""
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    starts, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)] + 0.0  # adding zero turns -0.0 into 0.0
        good = np.isfinite(found).all(axis=1) & found.any(axis=1)
        yield rows[good], found[good]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with their largest component between 0.5 and 1, changed by powers of two only, hence exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def read_vectors(table: DataFrame) -> DataFrame:
    """Usable vectors as bytes: vec_id, place (their length and label), digest, vector."""
    kind = table.schema["embedding"].dataType
    dtype = "<f4" if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType) else "<f8"
    names = ["vec_id", "place", "digest", "vector"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _vectors(batch.column(2)):
                raw = [v.tobytes() for v in vectors.astype(dtype)]
                places = [f"{vectors.shape[1]}:{label}" for label in batch.column(1).take(pa.array(rows)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(places, pa.string()),
                     pa.array([hashlib.blake2b(v, digest_size=16).digest() for v in raw], pa.binary()), pa.array(raw, pa.binary())], names)

    usable = table.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"),
        F.col("embedding").cast("array<float>" if dtype == "<f4" else "array<double>"))
    return usable.mapInArrow(read, "vec_id long, place string, digest binary, vector binary").withColumn("_type", F.lit(dtype))


def principal_axes(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The commonest length of vector, and the axes along which unit vectors of one place and that length spread most.

    Axes only decide how much can be skipped, never what is found. Each task sends
    one sum per pair of components.
    """
    length = vectors.groupBy(F.substring_index("place", ":", 1).cast("int").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return 0, np.zeros((0, 0))
    size = length["length"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                unit = _unit(_scaled(_matrix(batch.column(1), batch.column(2)[0].as_py())))
                _, place, n = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
                means = np.zeros((len(n), size))
                np.add.at(means, place, unit)
                unit -= (means / n[:, None])[place]
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.where(F.col("place").startswith(f"{size}:")).select("place", "vector", "_type").mapInArrow(spread, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size * size)
    total[cells["cell"]] = cells["value"]
    return size, np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :AXES]


def _matrix(raw: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(raw.to_pylist()), dtype).reshape(len(raw), -1).astype(np.float64)


def _projection(size: int, axes: np.ndarray):
    """Coordinates of unit vectors on AXES orthogonal axes; vectors of an uncommon length use their first components."""
    def project(unit: np.ndarray) -> np.ndarray:
        found = unit @ axes if unit.shape[1] == size else unit[:, :AXES]
        return np.pad(found, ((0, 0), (0, AXES - found.shape[1])))

    return project


def _with_cells(classes: DataFrame, project, reach: float) -> DataFrame:
    """Adds ``at``, the coordinates, and ``cells``, text that sorts like the grid cells."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, dtypes = batch.column("place").to_pylist(), batch.column("_type").to_pylist()
            sizes = np.array([int(p.split(":", 1)[0]) for p in places])
            at = np.zeros((len(batch), AXES))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                at[rows] = project(_unit(_scaled(_matrix(batch.column("vector").take(pa.array(rows)), dtypes[0]))))
            cells = (np.floor(at / reach) + 2**31).astype(">u4")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(at), pa.list_(pa.float64())), pa.array([c.tobytes() for c in cells], pa.binary())],
                [*batch.schema.names, "at", "cells"])

    schema = T.StructType([*classes.schema.fields, T.StructField("at", T.ArrayType(T.DoubleType())), T.StructField("cells", T.BinaryType())])
    return classes.mapInArrow(locate, schema)


def _gap(a: str, b: str) -> Column:
    """Squared distance of two intervals' boxes."""
    out = F.lit(0.0)
    for k in range(AXES):
        gap = F.greatest(F.lit(0.0), F.col(f"{a}.low")[k] - F.col(f"{b}.high")[k], F.col(f"{b}.low")[k] - F.col(f"{a}.high")[k])
        out = out + gap * gap
    return out


def _near_blocks(sequence: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks that may hold similar vectors: place, a, b with a <= b.

    Starts with each place's whole sequence against itself, and replaces a pair of
    intervals by the pairs of their parts that lie within reach.
    """
    low, high = (F.array(*[f(F.col("at")[k]) for k in range(AXES)]).alias(n) for f, n in ((F.min, "low"), (F.max, "high")))
    levels = [sequence.groupBy("place", "block").agg(low, high).checkpoint()]
    most = levels[0].agg(F.max("block")).first()[0] or 0
    while most > 0:
        most //= FAN
        low, high = (F.array(*[f(F.col(n)[k]) for k in range(AXES)]).alias(n) for f, n in ((F.min, "low"), (F.max, "high")))
        levels.append(levels[-1].groupBy("place", F.floor(F.col("block") / FAN).alias("block")).agg(low, high).checkpoint())
    pairs = levels.pop().select("place", F.col("block").alias("a"), F.col("block").alias("b"))
    for parts in reversed(levels):
        parts = parts.withColumn("_in", F.floor(F.col("block") / FAN))
        a, b = (parts.select("place", F.col("_in").alias(n), F.struct("block", "low", "high").alias(f"_{n}")) for n in "ab")
        pairs = (pairs.join(a, ["place", "a"]).join(b, ["place", "b"])
                 .where((F.col("_a.block") <= F.col("_b.block")) & (_gap("_a", "_b") <= reach * reach))
                 .select("place", F.col("_a.block").alias("a"), F.col("_b.block").alias("b")).checkpoint())
    return pairs


def _similar(vectors: np.ndarray, at: np.ndarray, first: int, similarity: float, reach: float) -> np.ndarray:
    """Which vectors are similar, as a square table. Of two blocks, ``first`` of them in one, only pairs across count.

    Goes through the sorted vectors tile by tile and skips tiles whose boxes are out of reach.
    """
    norms, n = np.linalg.norm(vectors, axis=1), len(vectors)
    found = np.zeros((n, n), bool)
    tiles = [(a, min(a + TILE, end)) for start, end in ((0, first), (first, n)) for a in range(start, end, TILE)]
    boxes = [(at[a:b].min(axis=0), at[a:b].max(axis=0)) for a, b in tiles]
    for i, (a, b) in enumerate(tiles):
        for j in range(i, len(tiles)):
            c, d = tiles[j]
            gap = np.maximum(0, np.maximum(boxes[i][0] - boxes[j][1], boxes[j][0] - boxes[i][1]))
            if (first < n and (a < first) == (c < first)) or gap @ gap > reach * reach:
                continue
            near = vectors[a:b] @ vectors[c:d].T / np.outer(norms[a:b], norms[c:d]) >= similarity
            found[a:b, c:d] |= near
            found[c:d, a:b] |= near.T
    np.fill_diagonal(found, False)
    return found


def _links(sequence: DataFrame, pairs: DataFrame, similarity: float, reach: float) -> DataFrame:
    """Compares the vectors of paired blocks: vec_id, its links in that pair, and the smallest vec_id it hangs together with."""
    sides = pairs.select("place", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    rows = (sequence.select("place", "block", "rank", "vec_id", "copies", "at", "vector", "_type").join(sides, ["place", "block"])
            .repartition("place", "a", "b").sortWithinPartitions("place", "a", "b", "rank")
            .select("place", "a", "b", "block", "vec_id", "copies", "at", "vector", "_type"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, 3):
            for start, end in zip(cuts[:-1], cuts[1:]):
                group = table.slice(start, end - start).combine_chunks()
                ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
                vectors = _scaled(_matrix(group["vector"], group["_type"][0].as_py()))
                at = np.stack(group["at"].to_numpy())
                block = group["block"].to_numpy()
                found = _similar(vectors, at, int((block == block[0]).sum()), similarity, reach)
                linked = np.flatnonzero(found.any(axis=1))
                if not len(linked):
                    continue
                found = found[np.ix_(linked, linked)]
                label = cluster(len(linked), lambda i, others: found[i, others])
                ids, n = ids[linked], found @ copies[linked]
                root = dict(links(ids, label).T.tolist())
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array([root.get(i, i) for i in ids.tolist()])], ["vec_id", "n", "root"])

    return rows.mapInArrow(compare, "vec_id long, n long, root long")


def similar_vectors(table: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every vector's links to others of its label: vec_id, n_links, component_id, kept.

    ``table`` has vec_id, embedding and label. Two vectors are linked if their labels
    are equal and their cosine, in double precision, is at least ``similarity``, which
    is above 0. component_id is the smallest vec_id reachable over links; that vector
    is kept. Equal vectors are compared once and counted as often as they occur.

    Linked with nothing are vectors without a label, null, empty or zero ones, and
    those with null or infinite components or NaN; also vectors of different lengths.
    Rows without a vec_id get no component. Rows that repeat a vec_id share its links.
    """
    ensure_checkpoint_dir(table.sparkSession)
    reach = math.sqrt(2 - 2 * similarity) + SLACK
    vectors = read_vectors(table).checkpoint()
    classes = vectors.groupBy("place", "digest", "vector", "_type").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    cells = _with_cells(classes, _projection(*principal_axes(vectors)), reach).checkpoint()
    sequence = ranked(cells, "place", ["cells", "vec_id"]).withColumn("block", F.floor(F.col("rank") / BLOCK)).checkpoint()
    found = _links(sequence, _near_blocks(sequence, reach), similarity, reach).checkpoint()
    linked = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("vec_id", "component")
    answers = (cells.select("place", "digest", "vec_id", "copies").join(linked, "vec_id", "left").join(groups, "vec_id", "left")
               .select("place", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    usable = vectors.select("vec_id", "place", "digest").join(answers, ["place", "digest"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return table.select(F.col("vec_id").cast("long")).join(usable, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between near-duplicates of the whole embeddings table."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
