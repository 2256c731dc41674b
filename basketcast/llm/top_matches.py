"""The exact best matches of many query vectors among all vectors, by inner product.

Among vectors extended by one component so that all have the same length M, the highest inner products belong
to the smallest distances: |q - x|^2 = |q|^2 + M^2 - 2 q.x.  That allows a join by a Voronoi diagram:

1. some queries serve as pivots, and every query belongs to the nearest one;
2. summaries say how far each cell's queries lie from its pivot, and how near the pivot's nearest vectors are;
   together they bound the distance within which any query of the cell has all of its best matches;
3. a vector is sent only to the cells that it can matter to, in blocks of bounded size;
4. every block is searched on its own, and each query keeps the best of what its blocks found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table_path
from .vectors import matrix, whole_vectors

TOP = 5
PIVOTS = 64
GROUP_QUERIES = 8192
BLOCK_VECTORS = 16384
QUERY_EVERY = 50

# Queries compared at a time within a block, and vectors at the start of it.
_QUERY_SLICE, _FIRST_VECTORS, _MOST_VECTORS = 512, 64, 4096

MATCHES = "query_id bigint, vec_id bigint, score bigint"
_MATCHES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
PLACED = "grp int, block int, vec_id bigint, v array<bigint>"


def _distances(x: np.ndarray, pivots: np.ndarray, longest: float | None) -> np.ndarray:
    """Distances of vectors from pivots; with ``longest`` the vectors are first extended to that length."""
    squares = (x * x).sum(1)[:, None] if longest is None else longest
    return np.sqrt(np.maximum(squares + (pivots * pivots).sum(1) - 2 * (x @ pivots.T), 0))


def _query_cells(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cell: its queries and the largest distance from its pivot."""
    count, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for batch in batches:
        if batch.num_rows:
            distance = _distances(matrix(batch["v"]), pivots, None)
            cell = distance.argmin(1)
            np.add.at(count, cell, 1)
            np.maximum.at(radius, cell, distance[np.arange(len(cell)), cell])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots), dtype=np.int32)), pa.array(count), pa.array(radius)], names=["cell", "n", "distance"])


def _nearest(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, longest: float, top: int) -> Iterator[pa.RecordBatch]:
    """The distances of the ``top`` vectors nearest to each pivot."""
    best = np.full((top, len(pivots)), np.inf)
    for batch in batches:
        if batch.num_rows:
            best = np.sort(np.concatenate([best, _distances(matrix(batch["v"]), pivots, longest)]), axis=0)[:top]
    cell = np.tile(np.arange(len(pivots), dtype=np.int32), top)
    known = np.isfinite(best.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(cell[known]), pa.array(best.ravel()[known])], names=["cell", "distance"])


def _place_queries(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, groups: np.ndarray, copies: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cell = _distances(matrix(batch["v"]), pivots, None).argmin(1)
            # The queries of a crowded cell are dealt over several groups.
            spread = groups[cell] + batch["salt"].to_numpy() % copies[cell]
            yield pa.RecordBatch.from_arrays([pa.array(spread.astype(np.int32)), batch["vec_id"], batch["v"]], names=["grp", "vec_id", "v"])


def _place_vectors(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, groups: np.ndarray, copies: np.ndarray, reach: np.ndarray, longest: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        needed = _distances(matrix(batch["v"]), pivots, longest) <= reach
        for group in np.unique(groups[copies > 0]):
            cells = (groups == group) & (copies > 0)
            rows = pa.array(np.flatnonzero(needed[:, cells].any(1)))
            for copy in range(copies[cells].max()):
                part = batch.take(rows)
                place = pa.array(np.full(len(rows), group + copy, np.int32))
                yield pa.RecordBatch.from_arrays([place, part["block"], part["vec_id"], part["v"]], names=["grp", "block", "vec_id", "v"])


def _search(queries: pa.Table, vectors: pa.Table, top: int) -> pa.Table:
    """The best matches of a block's queries among its vectors."""
    if not queries.num_rows or not vectors.num_rows:
        return _MATCHES.empty_table()
    vectors = vectors.sort_by("vec_id")
    ids, x = vectors["vec_id"].to_numpy(), matrix(vectors["v"]).astype(np.float64)
    out = []
    for at in range(0, queries.num_rows, _QUERY_SLICE):
        part = queries.slice(at, _QUERY_SLICE)
        own, q = part["vec_id"].to_numpy(), matrix(part["v"]).astype(np.float64)
        row = np.repeat(np.arange(len(q)), top)
        score, place = np.full(len(row), -np.inf), np.full(len(row), -1)
        start, size = 0, _FIRST_VECTORS
        while start < len(x):
            new = q @ x[start : start + size].T
            new[own[:, None] == ids[start : start + size]] = -np.inf
            # Later vectors have larger ids, so they must beat the last match kept.
            better, column = np.nonzero(new > score.reshape(-1, top)[:, -1:])
            rows, scores = np.concatenate([row, better]), np.concatenate([score, new[better, column]])
            places = np.concatenate([place, start + column])
            order = np.lexsort((places, -scores, rows))
            ends = np.searchsorted(rows[order], np.arange(len(q)))
            order = order[(ends[:, None] + np.arange(top)).ravel()]
            score, place = scores[order], places[order]
            start, size = start + size, min(2 * size, _MOST_VECTORS)
        found = np.isfinite(score)
        out.append(pa.table([own[row[found]], ids[place[found]], score[found].astype(np.int64)], schema=_MATCHES))
    return pa.concat_tables(out)


def _groups(count: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first group, number of groups) of each cell: near cells share a group, a crowded one has several."""
    first, copies, group, filled = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64), 0, 0
    for cell in np.argsort(_distances(pivots, pivots[:1], None)[:, 0], kind="stable"):
        if not count[cell]:
            continue
        if filled and filled + count[cell] > GROUP_QUERIES:
            group, filled = group + 1, 0
        first[cell], copies[cell] = group, -(-count[cell] // GROUP_QUERIES)
        if copies[cell] > 1:
            group += copies[cell]
        else:
            filled += count[cell]
    return first, copies


def top_matches(vectors: DataFrame, is_query: F.Column, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``top`` vectors with the highest inner product with each query.

    ``vectors`` has vec_id and embedding, whose components count as floor(256 * x); ``is_query`` says which rows
    are queries.  A query isn't its own match.  Ties go to the smaller vec_id; a query has fewer matches if
    there are fewer other vectors.  Rows without an id and vectors that are null, empty or hold null or non-finite
    components take no part.  Rows that repeat an id count once, with the smallest vector.  An empty table, or
    one without queries, gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = whole_vectors(vectors.where("vec_id IS NOT NULL"), F.col("vec_id").cast("bigint").alias("vec_id"), is_query.alias("is_query"))
    whole = whole.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")).checkpoint()
    square = F.aggregate("v", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    rows, longest = whole.agg(F.count("*"), F.max(square)).first()
    queries = whole.where("is_query")
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 31))
    chosen = [row.v for row in queries.orderBy(salt, "vec_id").limit(pivots).collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    points, longest = np.array(chosen, np.float64), float(longest)
    count, radius, nearest = np.zeros(len(points), np.int64), np.zeros(len(points)), np.full(len(points), np.inf)
    cells = queries.select("v").mapInArrow(partial(_query_cells, pivots=points), "cell int, n bigint, distance double")
    # Summaries are a few rows per pivot.
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n"), F.max("distance").alias("distance")).collect():
        count[row.cell], radius[row.cell] = row.n, row.distance
    # One more than asked for, as one of them may be the query itself.
    near = whole.select("v").mapInArrow(partial(_nearest, pivots=points, longest=longest, top=top + 1), "cell int, distance double")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    for row in near.withColumn("place", place).where(F.col("place") == top + 1).collect():
        nearest[row.cell] = row.distance
    # A query lies within ``radius`` of its pivot, so its matches do within ``nearest + radius`` of it, and within
    # that and another ``radius`` of the pivot.  The rest is room for rounding.
    reach = (nearest + 2 * radius) * (1 + 1e-9) + 1e-3
    groups, copies = _groups(count, points)
    blocks = -(-rows // BLOCK_VECTORS)
    placed = whole.select("vec_id", "v", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block")).mapInArrow(
        partial(_place_vectors, pivots=points, groups=groups, copies=copies, reach=reach, longest=longest), PLACED
    )
    asked = queries.select("vec_id", "v", salt.alias("salt")).mapInArrow(
        partial(_place_queries, pivots=points, groups=groups, copies=copies), "grp int, vec_id bigint, v array<bigint>"
    )
    everywhere = asked.select("grp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))).alias("block"), "vec_id", "v")
    found = everywhere.groupBy("grp", "block").cogroup(placed.groupBy("grp", "block")).applyInArrow(
        lambda asking, among: _search(asking, among, top), MATCHES
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % QUERY_EVERY == 0)


# The same rows in SQL, comparing every query with every vector.
EMBEDDING_MATCHES_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v FROM embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, CAST(row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, x.v) DESC, x.vec_id) AS INT) AS rank,
  x.vec_id, CAST(list_inner_product(q.v, x.v) AS BIGINT) AS score
FROM whole q JOIN whole x ON x.vec_id != q.vec_id WHERE q.vec_id % 50 = 0 QUALIFY rank <= 5
"""
