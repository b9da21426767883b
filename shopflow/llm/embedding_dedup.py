"""Near-duplicate embeddings by exact cosine, with most products left unfinished.

Vectors are turned to the axes of largest variance (PCA). Two tiles of vectors
are compared on the leading axes first; the norms of what is left bound the
rest of each product, and a pair is finished only if it can still reach the
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import stored
from shopflow.llm.components import connected_components

#: Vectors per side of a tile comparison, and leading axes that decide first.
TILE, LEADING = 2048, 16


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.array(embeddings.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _linked(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix: which rows of ``x`` and ``y`` (unit vectors) have a cosine of ``threshold`` or more."""
    a, b = x @ axes, y @ axes
    rest_a, rest_b = (np.linalg.norm(v[:, LEADING:], axis=1) for v in (a, b))
    possible = a[:, :LEADING] @ b[:, :LEADING].T + np.outer(rest_a, rest_b) >= threshold - 1e-9
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    linked = np.zeros(possible.shape, dtype=bool)
    if len(rows):
        linked[np.ix_(rows, columns)] = x[rows] @ y[columns].T >= threshold
    return linked & possible


def _stars(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id each row and column reaches within the tile."""
    far = np.iinfo(np.int64).max
    rows, columns = row_ids.copy(), column_ids.copy()
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, far).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], far).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _principal_axes(vectors: DataFrame, size: int, sample: int = 5000) -> np.ndarray:
    """Axes of ``size``-dimensional vectors by falling variance, from about ``sample`` vectors."""
    chosen = vectors.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    return np.linalg.eigh(np.cov(_unit(chosen["embedding"]).T).reshape(size, size) if len(chosen) > 1 else np.eye(size))[1][:, ::-1]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, group_rows: int = 12_000) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine reaches ``threshold``, whatever else their rows hold.

    Returns (vec_id, n_links, component_id): how many other rows are linked
    directly, and the smallest vec_id reachable by links. Null or zero vectors,
    those with null, infinite or NaN parts, and vectors of different sizes link
    with nothing. Equal vectors are compared once, as one row with its count.
    The rest is cut along the first axis into groups of about ``group_rows``;
    only groups near enough on that axis meet, each pair of groups in one task.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)")
    usable = vectors.where(sound)
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    parts = [_links_of_size(distinct.where(F.size("embedding") == size), size, threshold, group_rows)
             for (size,) in distinct.select(F.size("embedding")).distinct().collect()]
    if not parts:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = stored(found, "vector-links")
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("star").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = stored(
        distinct.join(counted, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-classes",
    )
    linked = vectors.join(classes, "embedding", "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links_of_size(distinct: DataFrame, size: int, threshold: float, group_rows: int) -> DataFrame:
    """(vec_id, links, star) per vector and pair of tiles in which it has links."""
    axes = _principal_axes(distinct, size)
    first = sum((F.col("embedding")[i] * float(v) for i, v in enumerate(axes[:, 0])), F.lit(0.0))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    placed = distinct.withColumn("place", first / norm)
    groups = max(1, round(distinct.count() / group_rows))
    edges = placed.approxQuantile("place", [i / groups for i in range(1, groups)], 0.1 / groups) if groups > 1 else []
    low, high = [-2.0, *edges], [*edges, 2.0]
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6  # unit vectors that near in angle are that near on any axis
    group = sum((F.when(F.col("place") >= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    meetings = F.array(*[F.array(*[F.struct(F.lit(min(i, j)).alias("left"), F.lit(max(i, j)).alias("right"))
                                   for j in range(groups) if low[j] - high[i] <= reach and low[i] - high[j] <= reach]) for i in range(groups)])
    dealt = placed.select("vec_id", "embedding", "copies", group.alias("group")).withColumn("pair", F.explode(meetings[F.col("group")]))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = (pdf[pdf["group"] == pdf[side].iloc[0]] for side in ("left", "right"))
        same, out = left["group"].iloc[:1].equals(right["group"].iloc[:1]), []
        if left.empty or right.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "star": []}).astype("int64")
        (xs, x_ids, x_copies), (ys, y_ids, y_copies) = ((_unit(p["embedding"]), p["vec_id"].to_numpy(), p["copies"].to_numpy()) for p in (left, right))
        for i in range(0, len(xs), TILE):
            for j in range(i if same else 0, len(ys), TILE):
                linked = _linked(xs[i : i + TILE], ys[j : j + TILE], axes, threshold)
                if same and i == j:
                    linked = linked | linked.T
                    np.fill_diagonal(linked, False)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, columns)]
                ids, other_ids = x_ids[i + rows], y_ids[j + columns]
                stars, other_stars = _stars(linked, ids, other_ids)
                out.append(pd.DataFrame({"vec_id": ids, "links": linked @ y_copies[j + columns], "star": stars}))
                if not (same and i == j):
                    out.append(pd.DataFrame({"vec_id": other_ids, "links": x_copies[i + rows] @ linked, "star": other_stars}))
        return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "links": [], "star": []}).astype("int64")

    dealt = dealt.select("vec_id", "embedding", "copies", "group", "pair.left", "pair.right")
    return dealt.groupBy("left", "right").applyInPandas(compare, "vec_id long, links long, star long")


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table; the first of each group of linked vectors is kept."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
