"""Approximate nearest neighbours by inner product: NN-descent, then greedy search of the graph.

The graph holds for every vector the best neighbours found so far. A round sends
each vector to all its neighbours; vectors that meet there have a neighbour in
common, are compared with each other, and take the best into their lists. Vectors
that lie side by side along random directions meet as well, along new directions
each time, because true neighbours need not have one in common. Rounds go on
until the lists hardly change.
Messages are grouped and merged by Spark, and a task compares one meeting after
another. A search starts from the vectors that a query already has for
neighbours and goes on to the neighbours of the best ones.

The graph works with half-precision copies of unit vectors. Results are scored
again in double precision with the original vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.blocks import tidy
from faultline.storage import materialize

#: Neighbours kept for each vector, and those that one meeting proposes to each of its members.
DEGREE, PROPOSED = 48, 12
#: Random directions of a round, and the cuts that give a vector's place along each.
DIRECTIONS, CUTS = 10, 20
#: The graph is done when a round replaces less than this share of the nearest neighbours.
SETTLED = 0.01
#: Vectors compared at one time. Larger meetings are compared in several such groups.
MEETING = 512
LISTS = "id bigint, vector binary, others binary, scores binary"
GRAPH = f"{LISTS}, new bigint"


def rows_of(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def binary(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    raw = np.ascontiguousarray(matrix)
    ends = np.arange(len(raw) + 1, dtype=np.int32) * (raw.nbytes // max(len(raw), 1))
    return pa.BinaryArray.from_buffers(pa.binary(), len(raw), [None, pa.py_buffer(ends), pa.py_buffer(raw)])


def grouped(rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to tables that hold whole groups of ``key``, many small groups in each."""
    at = rows.columns.index(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(at).to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:
                yield from work(pa.Table.from_batches([*held, batch.slice(0, last)])).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(tidy(run), schema)


def compare(table: pa.Table) -> pa.Table:
    """Compare all vectors that meet at a hub and propose to each the best others."""
    table = table.combine_chunks()
    hubs, ids = table["hub"].to_numpy(), table["id"].to_numpy()
    vectors = rows_of(table["vector"], np.float16).astype(np.float32)
    borders = np.flatnonzero(np.diff(hubs, prepend=hubs[0] - 1, append=hubs[-1] + 1))
    found = []
    for first, end in zip(borders[:-1], borders[1:], strict=True):
        for a in range(first, end, MEETING):
            b = min(a + MEETING, end)
            if b - a < 2:
                continue
            own, count = ids[a:b], min(PROPOSED, b - a - 1)
            scores = vectors[a:b] @ vectors[a:b].T
            np.fill_diagonal(scores, -np.inf)
            best = np.argpartition(scores, -count, axis=1)[:, -count:]
            others, values = np.full((b - a, PROPOSED), -1), np.full((b - a, PROPOSED), -np.inf, np.float32)
            others[:, :count], values[:, :count] = own[best], np.take_along_axis(scores, best, axis=1)
            found.append((own, others, values))
    if not found:
        found = [(np.zeros(0, np.int64), np.zeros((0, PROPOSED), np.int64), np.zeros((0, PROPOSED), np.float32))]
    ids, others, values = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"id": ids, "vector": pa.nulls(len(ids), pa.binary()), "others": binary(others), "scores": binary(values)})


def merge(table: pa.Table, count: int) -> pa.Table:
    """One list of the ``DEGREE`` best different neighbours for each vector, and how many of the first ``count`` are new."""
    table = table.combine_chunks()
    ids = table["id"].to_numpy()
    sizes = pc.binary_length(table["others"]).to_numpy() // 8
    owner = np.repeat(ids, sizes)
    others = np.frombuffer(b"".join(table["others"].to_pylist()), np.int64)
    scores = np.frombuffer(b"".join(table["scores"].to_pylist()), np.float32)
    found = np.repeat(table["vector"].is_null().to_numpy(), sizes)
    real = others >= 0
    owner, others, scores, found = owner[real], others[real], scores[real], found[real]
    order = np.lexsort([found, others, owner])
    owner, others, scores, found = owner[order], others[order], scores[order], found[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (others[1:] != others[:-1])
    owner, others, scores, found = owner[first], others[first], scores[first], found[first]
    order = np.lexsort([others, -scores, owner])
    owner, others, scores, found = owner[order], others[order], scores[order], found[order]
    nodes = table.filter(table["vector"].is_valid())
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    row = np.searchsorted(nodes["id"].to_numpy(), owner)
    kept = place < DEGREE
    lists, values = np.full((len(nodes), DEGREE), -1), np.full((len(nodes), DEGREE), -np.inf, np.float32)
    lists[row[kept], place[kept]], values[row[kept], place[kept]] = others[kept], scores[kept]
    new = np.bincount(row[found & (place < count)], minlength=len(nodes))
    columns = [nodes["id"], nodes["vector"], binary(lists), binary(values), pa.array(new)]
    return pa.table(columns, ["id", "vector", "others", "scores", "new"])


def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send every vector to its neighbours and to itself."""
    for batch in batches:
        ids, others = batch.column(0).to_numpy(), rows_of(batch.column(2), np.int64)
        hubs = np.concatenate([others, ids[:, None]], axis=1)
        row, _ = np.nonzero(hubs >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hubs[hubs >= 0]), pa.array(ids[row]), batch.column(1).take(pa.array(row))], ["hub", "id", "vector"]
        )


def side_by_side(nodes: DataFrame, sample: np.ndarray, seed: int) -> DataFrame:
    """Compare vectors that lie side by side along random directions; ``sample`` holds some of the vectors.

    A direction is a series of cuts, each halfway between two groups of the sample.
    """
    rng = np.random.default_rng(seed)
    ends = rng.integers(0, len(sample), (2, DIRECTIONS * CUTS))
    across = (sample[ends[0]] - sample[ends[1]]).T
    middle = np.median(sample @ across, axis=0)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = rows_of(batch.column(1), np.float16).astype(np.float32)
            sides = (vectors @ across > middle).reshape(-1, DIRECTIONS, CUTS)
            place = sides @ (1 << np.arange(CUTS)[::-1]) + (np.arange(DIRECTIONS) << CUTS)
            row = pa.array(np.repeat(np.arange(len(vectors)), DIRECTIONS))
            columns = [pa.array(place.ravel()), batch.column(0).take(row), batch.column(1).take(row)]
            yield pa.RecordBatch.from_arrays(columns, ["place", "id", "vector"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hubs = np.arange(batch.num_rows) // MEETING
                table = pa.table([hubs, batch.column(1), batch.column(2)], ["hub", "id", "vector"])
                yield from compare(table).to_batches()

    places = nodes.select("id", "vector").mapInArrow(along, "place bigint, id bigint, vector binary")
    return places.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInArrow(meet, LISTS)


def neighbour_graph(nodes: DataFrame, count: int = 20) -> DataFrame:
    """The graph over rows of id and vector (half-precision bytes): with others and scores, best first.

    The first lists come from random directions alone; each further round is one
    of NN-descent with new directions. It ends when the ``count`` nearest settle.
    """
    lists = nodes.select("id", "vector", F.lit(b"").alias("others"), F.lit(b"").alias("scores"))
    some = nodes.orderBy(F.xxhash64("id")).limit(1000).select("vector").toArrow()["vector"]
    if not len(some):
        return lists
    sample = rows_of(some, np.float16).astype(np.float32)
    settle = lambda rows: materialize(grouped(rows, "id", lambda x: merge(x, count), GRAPH), "graph")
    lists = settle(lists.unionByName(side_by_side(lists, sample, 0)))
    for seed in itertools.count(1):
        met = grouped(lists.mapInArrow(send, "hub bigint, id bigint, vector binary"), "hub", compare, LISTS)
        lists = settle(lists.drop("new").unionByName(met).unionByName(side_by_side(lists, sample, seed)))
        if lists.agg(F.avg("new")).first()[0] < SETTLED * count:
            return lists


def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each neighbour of each vector, with its place in the list."""
    for batch in batches:
        ids, others = batch.column(0).to_numpy(), rows_of(batch.column(1), np.int64)
        row, place = np.nonzero(others >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(others[others >= 0]), pa.array(place)], ["id", "other", "place"]
        )


def nearest(
    vectors: DataFrame, is_query: str, count: int = 20, key: str = "vec_id", vector: str = "embedding", beam: int = 16
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each row of ``vectors`` that ``is_query`` selects.

    Returns query_id, rank (from 1), ``key`` and score, ties to the smaller
    ``key``; a query is not its own neighbour. Rows whose vector is NULL, zero or
    has a NULL or non-finite component, or whose ``key`` is NULL, take no part.
    Equal vectors are one node of the graph, so many copies cost no more than one.

    Meant for vectors of about equal length, as embeddings mostly are. Where
    lengths differ much, the longest vectors are near everything by inner product
    and the graph's neighbours lead to them less surely.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), value.alias("vector"), F.expr(is_query).alias("asks"))
    rows = materialize(rows.where(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)), "vectors")

    # Smallest ids of each vector; counted in parts first, so that no group holds all copies.
    first = lambda ids: F.slice(F.sort_array(ids), 1, count + 1)
    parts = rows.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(1024)).alias("part"))
    parts = parts.agg(first(F.collect_set("id")).alias("ids"))
    nodes = parts.groupBy("vector").agg(first(F.flatten(F.collect_list("ids"))).alias("ids"))
    nodes = materialize(nodes.withColumn("id", F.get("ids", F.lit(0))), "nodes")
    longest = nodes.agg(F.max(dot(F.col("vector"), F.col("vector")))).first()[0] or 1.0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more component makes all vectors equally long; then the largest product is the smallest angle.
        for batch in batches:
            own = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))
            rest = np.sqrt(np.maximum(longest - (own * own).sum(axis=1, keepdims=True), 0))
            unit = np.hstack([own, rest]) / np.sqrt(longest)
            yield pa.RecordBatch.from_arrays([batch.column(0), binary(unit.astype(np.float16))], ["id", "vector"])

    graph = neighbour_graph(nodes.select("id", "vector").mapInArrow(scale, "id bigint, vector binary"), count)
    edges = graph.select("id", "others").mapInArrow(reach, "id bigint, other bigint, place bigint")

    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(nodes.select("vector", "id"), "vector")
    queries = materialize(queries.select("query_id", "id"), "queries")
    asked = queries.select("id").distinct()
    start = edges.join(asked, "id")
    onward = start.where(F.col("place") < beam).select(F.col("id").alias("q"), F.col("other").alias("id")).join(edges, "id")
    seen = (
        start.select(F.col("id").alias("q"), "other")
        .union(onward.select("q", "other"))
        .union(asked.select(F.col("id").alias("q"), "id"))
        .distinct()
    )
    mine = nodes.select(F.col("id").alias("q"), F.col("vector").alias("own"))
    scored = seen.join(nodes.withColumnRenamed("id", "other"), "other").join(mine, "q")
    scored = scored.select("q", "ids", dot(F.col("own"), F.col("vector")).alias("score"))
    order = [F.desc("score"), F.asc("id")]
    best = scored.select("q", "score", F.explode("ids").alias("id"))
    best = best.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(*order))).where(F.col("n") <= count + 1)
    found = queries.withColumnRenamed("id", "q").join(best, "q").where("id != query_id")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return found.where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")
