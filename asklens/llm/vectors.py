"""Find near copies of embedding vectors with an inverted index of product-quantised residuals.

Each distinct vector lies in the list of its nearest coarse centroid, as subspace codes of its
residual.  It probes its own list and every other whose boundary is near enough for a similar
vector to lie beyond it.  Table lookups give the distance to each code; the known error of the
code bounds the true distance, so no similar vector of a probed list is lost.  What is left is
ranked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.llm.components import connected_components
from asklens.llm.linking import whole_numbers
from asklens.session import table_path

COSINE = 0.95
#: Vectors that the index is fitted on, chosen by hash; every vector is indexed.
SAMPLE_VECTORS = 16_384
#: Vectors in a list on average, up to ``MOST_LISTS`` lists.
LIST_VECTORS, MOST_LISTS = 256, 4096
#: Dimensions of a subspace and codewords in each.
SUBSPACE, CODEWORDS = 8, 256
#: Lists are probed up to so many standard deviations of a similar vector's difference beyond their
#: boundary.  The difference is taken to vary as vectors vary within a list, and no less than evenly
#: in all directions.
PROBE_DEVIATIONS = 3.0
#: Vectors of a list, and queries to it, that a task compares at once.
PART_VECTORS = 2048
#: Vectors whose distances to all lists are held at once: 16 MB for ``MOST_LISTS``.
BLOCK_VECTORS = 512


def _centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means from evenly spread rows; an empty cluster keeps its centroid."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, points[:, d], len(centroids)) for d in range(points.shape[1])], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the centroid nearest to each point."""
    return np.concatenate([_distances(points[i:i + BLOCK_VECTORS], centroids).argmin(axis=1)
                           for i in range(0, len(points), BLOCK_VECTORS)])


class ResidualIndex:
    """Coarse centroids, and codewords for each subspace of what they leave."""

    def __init__(self, sample: np.ndarray, lists: int, cosine: float):
        self.lists = _centroids(sample, lists)
        residuals = sample - self.lists[_nearest(sample, self.lists)]
        self.cuts = list(range(0, sample.shape[1], SUBSPACE)) + [sample.shape[1]]
        self.words = [_centroids(residuals[:, a:b], CODEWORDS) for a, b in zip(self.cuts, self.cuts[1:])]
        self.radius = np.sqrt(2 - 2 * cosine)
        # Distances between centroids turned this way, over their plain distances, give the share of
        # the variance within lists that lies along the line between them.
        values, axes = np.linalg.eigh(residuals.T @ residuals)
        values = np.maximum(values, 0)
        self.turned = self.lists @ (axes * np.sqrt(values / max(values.sum(), 1e-300)))

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """List, codes and coding error of unit vectors, and the lists that each must probe."""
        far = _distances(points, self.lists)
        own = far.argmin(axis=1)
        left = points - self.lists[own]
        codes = np.empty((len(points), len(self.words)), dtype=np.uint8)
        for m, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            codes[:, m] = _distances(left[:, a:b], self.words[m]).argmin(axis=1)
            left[:, a:b] -= self.words[m][codes[:, m]]
        # Distance of a vector from the plane between its own centroid and each other one.
        between = np.sqrt(_distances(self.lists[own], self.lists))
        spread = np.maximum(np.sqrt(_distances(self.turned[own], self.turned)), between / np.sqrt(points.shape[1]))
        margin = np.minimum(between, PROBE_DEVIATIONS * spread) * self.radius
        reach = (far - far[np.arange(len(points)), own][:, None]) <= 2 * margin
        reach[np.arange(len(points)), own] = True
        return own, codes, np.sqrt((left * left).sum(axis=1)), [np.flatnonzero(r) for r in reach]

    def candidates(self, queries: np.ndarray, number: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which vectors of list ``number`` may lie within the radius of each query."""
        left, total = queries - self.lists[number], 0
        for m, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            total = total + _distances(left[:, a:b], self.words[m]).astype(np.float32)[:, codes[:, m]]
        return np.sqrt(total) <= self.radius + errors + 1e-3


class IndexByLength:
    """One index for each length of vectors in a sample; their lists are numbered through.

    A length that the sample lacks has one list, without codes, in which every vector is a candidate.
    """

    def __init__(self, sample: pd.Series, lists: int, cosine: float):
        self.indexes, self.starts, start = {}, {}, 0
        for length, vectors in sample.groupby(sample.map(len)):
            share = max(1, lists * len(vectors) // len(sample))
            self.indexes[length] = ResidualIndex(unit_vectors(vectors), min(MOST_LISTS, share), cosine)
            self.starts[length] = start
            start += len(self.indexes[length].lists)

    def place(self, vectors: pd.Series) -> pd.DataFrame:
        """``list, codes, error, probes`` for vectors of one length."""
        length = len(vectors.iloc[0])
        if length not in self.indexes:
            rows = [(-length, b"", 0.0, [-length])] * len(vectors)
        else:
            start = self.starts[length]
            own, codes, errors, probes = self.indexes[length].place(unit_vectors(vectors))
            rows = [(n + start, c.tobytes(), e, p + start) for n, c, e, p in zip(own, codes, errors, probes)]
        return pd.DataFrame(rows, index=vectors.index, columns=["list", "codes", "error", "probes"])

    def candidates(self, queries: np.ndarray, number: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which vectors of list ``number`` may be similar to each query."""
        length = queries.shape[1]
        if length not in self.indexes:
            return np.ones((len(queries), len(codes)), dtype=bool)
        return self.indexes[length].candidates(queries, number - self.starts[length], codes, errors)


def unit_vectors(values: pd.Series) -> np.ndarray:
    points = np.stack(values.to_numpy()).astype(np.float64)
    # Scaled first, so that squares of very large or small components stay in range.
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.sqrt((points * points).sum(axis=1, keepdims=True))


def _comparable(vector: Column) -> Column:
    """True for vectors that have a direction: finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_classes(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors found with at least this cosine, ``component_id`` is the
    smallest id reachable over such links, and the vector that bears it is kept.  Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing, and vectors of
    different lengths don't link.  Equal vectors are compared once and counted as often as they
    come; repeated ids are vectors of their own but share what their id decides.
    """
    value = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    rows = vectors.select("vec_id", value.alias("vector")).withColumn("fits", _comparable(F.col("vector")))
    rows = rows.select("vec_id", "vector", F.when(F.col("fits"), F.xxhash64("vector")).alias("node"))
    distinct = (rows.filter("node is not null").groupBy("node", "vector")
                .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies")).checkpoint())
    ids = rows.select("vec_id", "node")
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).select("vector").toPandas()
    if sample.empty:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    lists = distinct.count() // LIST_VECTORS
    index = vectors.sparkSession.sparkContext.broadcast(IndexByLength(sample["vector"], lists, cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(rows), BLOCK_VECTORS):
                    block = rows.iloc[start:start + BLOCK_VECTORS]
                    yield block[["node", "copies", "vector"]].join(index.value.place(block["vector"]))

    placed = distinct.mapInPandas(place, "node long, copies long, vector array<double>, list int, codes binary, "
                                         "error double, probes array<int>").checkpoint()
    # Lists and their queries are cut into parts by hash, and every part meets every other.
    probing = placed.select("node", "copies", "vector", F.col("list").alias("home"), F.explode("probes").alias("list"))

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(F.col("list").alias(f"_{name}")).agg(
            F.ceil(F.count("*") / PART_VECTORS).cast("int").alias(name))

    sizes = parts(placed, "stored").join(parts(probing, "asking"), F.col("_stored") == F.col("_asking"))
    sizes = sizes.select(F.col("_stored").alias("_list"), "stored", "asking")

    def dealt(table: DataFrame, own: str, other: str, salt: str) -> DataFrame:
        table = table.join(sizes, F.col("list") == F.col("_list")).drop("_list")
        table = table.withColumn(f"{own}_part", F.pmod(F.xxhash64(F.lit(salt), "node"), F.col(own)).cast("int"))
        return table.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def compare(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asking):
            codes = np.frombuffer(b"".join(stored["codes"]), np.uint8).reshape(len(stored), -1)
            points, queries = unit_vectors(stored["vector"]), unit_vectors(asking["vector"])
            copies, node = stored["copies"].to_numpy(), stored["node"].to_numpy()
            names = pd.factorize(np.concatenate([node, asking["node"].to_numpy()]))[0]
            tree = np.arange(names.max() + 1)
            # A link counts at both ends: for a stored vector that doesn't probe the other's list, here.
            homes, home = np.unique(asking["home"], return_inverse=True)
            probed = np.concatenate(stored["probes"].to_numpy())
            prober = np.repeat(np.arange(len(stored)), stored["probes"].map(len))
            unasked = np.ones((len(homes), len(stored)), dtype=bool)
            at = np.minimum(np.searchsorted(homes, probed), len(homes) - 1)
            known = homes[at] == probed
            unasked[at[known], prober[known]] = False
            asking_copies, missed = asking["copies"].to_numpy(), np.zeros(len(stored), dtype=np.int64)
            for start in range(0, len(queries), 256):
                block = slice(start, start + 256)
                near = index.value.candidates(queries[block], stored["list"].iloc[0], codes,
                                              stored["error"].to_numpy())
                for q in np.flatnonzero(near.any(axis=1)):
                    own = asking["node"].iloc[start + q]
                    at = np.flatnonzero(near[q])
                    at = at[(points[at] @ queries[start + q] >= cosine) & (node[at] != own)]
                    if not len(at):
                        continue
                    missed[at] += unasked[home[start + q], at] * asking_copies[start + q]
                    # One link to each tree it doesn't belong to yet is enough for the components.
                    mine = tree[names[len(node) + start + q]]
                    others, first = np.unique(tree[names[at]], return_index=True)
                    joins = node[at[first[others != mine]]]
                    tree[np.isin(tree, others)] = mine
                    out.append((own, None, copies[at].sum()))
                    out += [(own, other, 0) for other in joins]
            out += [(node[i], None, missed[i]) for i in np.flatnonzero(missed)]
        return whole_numbers(out, ["a", "b", "n"])

    keys = ["list", "stored_part", "asking_part"]
    stored = dealt(placed, "stored", "asking", "stored")
    asking = dealt(probing, "asking", "stored", "asking")
    asking = asking.toDF(*asking.columns)  # columns of its own, apart from those of ``stored``
    found = (stored.groupBy(*keys).cogroup(asking.groupBy(*keys))
             .applyInPandas(compare, "a long, b long, n long").checkpoint())
    links = found.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("links"))
    classes = connected_components(found.filter("b is not null").select("a", "b"))
    nodes = (distinct.select("node", "least_id", "copies").join(links, F.col("node") == F.col("_a"), "left")
             .join(classes.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = nodes.groupBy(F.col("component").alias("_component")).agg(F.min("least_id").alias("component_id"))
    nodes = nodes.join(least, F.col("component") == F.col("_component")).select(
        F.col("node").alias("_node"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("_node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return ids.join(nodes, F.col("node") == F.col("_node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return vector_classes(spark.read.parquet(table_path(tables_dir, "embeddings")))
