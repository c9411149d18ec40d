"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import block_pairs
from tessera.llm.components import connected_components
from tessera.session import materialize
from tessera.sources import read_table

# Most vectors that the cells are fitted on; every vector is assigned and compared.
SAMPLE_ROWS = 20_000
CELL_ROWS = 1_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres that maximise the cosine of each unit vector to its nearest centre."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centres = np.where(norms[:, None] > 1e-9, sums / np.maximum(norms, 1e-9)[:, None], centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Cells of each unit vector: first its nearest centre, then those it may have links in.

    Two vectors of cosine ``threshold`` lie a known chord apart. If their nearest centres
    differ, one of them is within half that chord of the plane between the centres, so
    giving each vector the cells behind planes that close makes every such pair meet.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-9
    cosines = vectors @ centres.T
    home = cosines.argmax(axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2) if len(centres) <= 64 else np.sqrt(
        np.maximum(0, 2 - 2 * (centres @ centres.T)[home])
    )
    near = cosines[np.arange(len(home)), home][:, None] - cosines <= reach * apart + 1e-12
    near[np.arange(len(home)), home] = False
    return [np.append(h, np.flatnonzero(row)).astype(np.int32) for h, row in zip(home, near, strict=True)]


def _compare(threshold: float, cells: int):
    """For one pair of blocks in a cell: each vector's links and the lowest vector of its local component."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        cell = int(group["cell"].iloc[0])
        unit, ids = unit_rows(np.stack(group["vector"])), group["point"].to_numpy()
        home = np.array([c[0] for c in group["cells"]])
        inside = np.zeros((len(group), cells), bool)
        for row, own in zip(inside, group["cells"], strict=True):
            row[own] = True
        first, second = group["_first"].iloc[0], group["_second"].iloc[0]
        a = np.flatnonzero(group["_block"].to_numpy() == first)
        b = np.flatnonzero(group["_block"].to_numpy() == second)
        i, j = np.nonzero(unit[a] @ unit[b].T >= threshold)
        i, j = a[i], b[j]
        keep = i < j if first == second else np.ones(len(i), bool)
        # A pair that meets in several cells counts in one: of its two home cells, the
        # lower if both vectors are there, else the other.
        low, high = np.minimum(home[i], home[j]), np.maximum(home[i], home[j])
        keep &= cell == np.where(inside[i, low] & inside[j, low], low, high)
        i, j = i[keep], j[keep]
        weight = group["copies"].to_numpy()
        links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, before[i])
        found = pd.DataFrame({"point": ids, "links": links.astype(np.int64), "lowest": lowest})
        return found[found["links"] > 0]

    return run


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    sample_rows: int = SAMPLE_ROWS, cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one for each row of ``vectors``.

    Two vectors link if their labels are equal and their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly; a component is named by its
    smallest key, and only that vector is kept. Rows without a key or label, and vectors
    that are null, empty, zero or hold null or non-finite values, link with nothing and
    are kept. Equal vectors are compared once and count as many times as they occur.
    """
    usable = F.expr(
        "coalesce(_key is not null and label is not null and size(vector) > 0 "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
        "and exists(vector, x -> x != 0), false)"
    )
    rows = vectors.select(F.col(key).alias("_key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("usable", usable)
    points = materialize(
        rows.where("usable").groupBy("label", "vector").agg(F.min("_key").alias("point"), F.count("*").alias("copies")),
        "vectors",
    )
    count = points.count()
    sample = points.orderBy(F.xxhash64("point"), "point").limit(sample_rows).select("vector").toPandas()["vector"]
    by_size: dict[int, list] = {}
    for x in sample:
        by_size.setdefault(len(x), []).append(x)
    cells = max(1, min(math.ceil(count / cell_rows), len(sample) // 10))
    centres = {n: spherical_kmeans(unit_rows(np.stack(xs)), min(cells, len(xs))) for n, xs in by_size.items()}

    @F.pandas_udf("array<int>")
    def cells_udf(column: pd.Series) -> pd.Series:
        found = pd.Series([np.zeros(1, np.int32)] * len(column), index=column.index)
        for n, part in column.groupby(column.map(len)):
            if n in centres:  # vectors of a length that the sample lacks share one cell
                found[part.index] = pd.Series(cells_of(unit_rows(np.stack(part)), centres[n], threshold), part.index)
        return found

    placed = points.withColumn("width", F.size("vector")).withColumn("cells", cells_udf("vector"))
    placed = materialize(placed.withColumn("cell", F.explode("cells")), "vector-cells")
    group = ["label", "width", "cell"]
    found = block_pairs(placed, group, "point", cell_rows).groupBy(*group, "_first", "_second")
    found = materialize(
        found.applyInPandas(_compare(threshold, cells), "point long, links long, lowest long"), "vector-links"
    )
    components = connected_components(found, "point", "lowest")
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    results = (
        points.join(links, "point", "left")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .select("label", "vector", "point", "copies", "links", "component")
        .withColumn("usable", F.lit(True))
    )
    return rows.join(results, ["usable", "label", "vector"], "left").select(
        F.col("_key").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "point", "_key").alias("component_id"),
        F.coalesce(F.col("_key") == F.coalesce("component", "point", "_key"), F.lit(True)).alias("kept"),
    )


def vector_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label at a cosine of 0.98 and keep one of each component."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
