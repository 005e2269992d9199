"""Find near-duplicate embeddings by exact cosine similarity search, using dual-tree traversal of a cover tree.

The upper levels of the tree are stored in DataFrames. A node too large for one task is split among centres
at least half its radius apart, and each child's covering radius is computed over all its members. Node
pairs are expanded at each split and pruned as soon as their radii rule out any link. Link counts for fully
linked leaf pairs follow from the leaf sizes; the remaining pairs are distributed to tasks, which continue
the traversal on each leaf's local tree.

Pruning is only effective when the data is clustered. For vectors distributed uniformly in many dimensions,
nearly all leaf pairs remain and the cost is quadratic in the row count.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.llm.arrays import union_components
from studypulse.llm.corpus import read_table, skew_aware_join, stored
from studypulse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    arrange,
    cosine_to_distance,
    normalise_vectors,
    build_epsilon_net,
)
from studypulse.llm.workers import map_groups, prepare_workers
from studypulse.operators.graph import connected_components
from studypulse.operators.ranking import top_per_group

THRESHOLD = 0.95
LEAF_ROWS = 8192

_MIN_CANDIDATES = 4
_MAX_CANDIDATES = 64
_ROUTED_SCHEMA = "vec_id long, vector array<double>, parent string, branch long, distance double, centre array<double>"


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = THRESHOLD, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that vector is the one kept.
    ``leaf_rows`` bounds per-task memory and never affects the result.

    Vectors that are null, empty or all zero, contain a null or non-finite value, or have a null id get no
    links. Vectors of different dimensions are never linked. Rows sharing an id are deduplicated to the
    smallest valid vector and all receive its result. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1 - 1e-9:
        raise ValueError(
            "The threshold must lie between 0 and 1, and not within rounding of 1."
        )
    vec_id, vector = F.col("vec_id"), F.col("vector")
    input_df = embeddings.select(
        vec_id.cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = (
        vec_id.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < np.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    points = (
        input_df.filter(is_valid).groupBy("vec_id").agg(F.min(vector).alias("vector"))
    )

    max_distance = float(cosine_to_distance(threshold))
    members, pairs = _partition_into_leaves(
        stored(points, "points"), max_distance, leaf_rows
    )
    fully_linked = F.col("farthest") <= max_distance - DISTANCE_TOLERANCE
    links = _count_clique_links(members, pairs.filter(fully_linked)).unionByName(
        _count_links_by_traversal(
            members, pairs.filter(~fully_linked), threshold, leaf_rows
        )
    )
    links = stored(links, "links")
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        links.select(vec_id.alias("node"), "peer")
    ).withColumnRenamed("node", "vec_id")
    ids = input_df.select("vec_id")
    component_id = F.coalesce("component", "vec_id")
    joined = (
        ids.filter(vec_id.isNotNull())
        .join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
    )
    return joined.unionByName(
        ids.filter(vec_id.isNull()), allowMissingColumns=True
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _partition_into_leaves(
    points: DataFrame, max_distance: float, leaf_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their leaf's ``node``, ``size`` and ``anchor``, and the candidate leaf pairs.

    There is one root per vector length. A node whose radius guarantees a clique is a leaf regardless of size.
    """
    points = points.withColumn("node", F.size("vector").cast("string"))
    nodes = points.groupBy("node").agg(
        *_size_and_anchor_aggregates(), F.lit(2.0).alias("radius")
    )
    nodes = stored(nodes.withColumn("centre", F.array().cast("array<double>")), "nodes")
    pairs = _filter_nearby_pairs(
        nodes.select(F.struct("*").alias("a"), F.struct("*").alias("b")), max_distance
    )
    is_leaf = (F.col("size") <= leaf_rows) | (
        2 * F.col("radius") <= max_distance - DISTANCE_TOLERANCE
    )
    leaf_members = []
    for level in count():
        joined = skew_aware_join(points, nodes.drop("centre"), "node", "vec_id")
        leaf_members.append(joined.filter(is_leaf))
        if nodes.filter(~is_leaf).isEmpty():
            return stored(reduce(DataFrame.unionByName, leaf_members), "members"), pairs
        routed = stored(
            _split_nodes(joined.filter(~is_leaf), level, leaf_rows), "routed"
        )
        children = routed.groupBy("parent", "node").agg(
            *_size_and_anchor_aggregates(),
            F.max("distance").alias("radius"),
            F.first("centre", ignorenulls=True).alias("centre"),
        )
        next_nodes = stored(
            children.unionByName(
                nodes.filter(is_leaf).withColumn("parent", F.col("node"))
            ),
            "nodes",
        )
        points = routed.select("vec_id", "vector", "node")
        nodes = next_nodes.drop("parent")
        pairs = stored(
            _filter_nearby_pairs(_expand_child_pairs(pairs, next_nodes), max_distance),
            "pairs",
        )


def _size_and_anchor_aggregates() -> list[Column]:
    return [F.count("*").alias("size"), F.min("vec_id").alias("anchor")]


def _n_slices(size_col: str, leaf_rows: int) -> Column:
    return F.ceil(F.col(size_col) / leaf_rows)


def _assign_slice(leaf_rows: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), _n_slices("size", leaf_rows)).alias("slice")


def _explode_slices(size_col: str, leaf_rows: int) -> Column:
    return F.explode(F.sequence(F.lit(0), _n_slices(size_col, leaf_rows) - 1))


def _split_nodes(points: DataFrame, level: int, leaf_rows: int) -> DataFrame:
    """Assign each point to a child node. Candidate centres are sampled by hash: two per slice, within fixed limits."""
    sampled = top_per_group(
        points,
        ["node"],
        [F.xxhash64("vec_id", F.lit(level)), "vec_id"],
        _MAX_CANDIDATES,
    )
    n_candidates = F.greatest(2 * _n_slices("size", leaf_rows), F.lit(_MIN_CANDIDATES))
    candidates = sampled.filter(F.col("place") <= n_candidates).select(
        F.col("node").alias("owner"),
        _explode_slices("size", leaf_rows).alias("part"),
        "place",
        F.col("vector").alias("candidate"),
        (F.col("radius") / 2).alias("cover"),
    )
    prepare_workers(points.sparkSession)
    slices = points.select(
        "node", _assign_slice(leaf_rows), "vec_id", "vector"
    ).groupBy("node", "slice")
    routed = slices.cogroup(candidates.groupBy("owner", "part")).applyInArrow(
        _assign_to_centres, _ROUTED_SCHEMA
    )
    return routed.withColumn("node", F.concat_ws("/", "parent", "branch"))


def _assign_to_centres(members: pa.Table, candidates: pa.Table) -> pa.Table:
    """Assign each member to its nearest centre.

    If a centre covers multiple candidates, members outside its covering radius go to a separate branch.
    """
    radius = candidates["cover"][0].as_py()
    sample = normalise_vectors(_to_matrix(candidates.sort_by("place")["candidate"]))
    centre_indices, n_covered = np.unique(
        build_epsilon_net(sample, radius), return_counts=True
    )
    centres = sample[centre_indices]
    points = normalise_vectors(
        pc.list_flatten(members["vector"]).to_numpy().reshape(-1, centres.shape[1])
    )
    nearest = (points @ centres.T).argmax(axis=1)
    distances = np.linalg.norm(points - centres[nearest], axis=1)
    branches = 2 * nearest + ((n_covered[nearest] > 1) & (distances > radius))
    is_repeat = np.ones(len(points), bool)
    is_repeat[np.unique(branches, return_index=True)[1]] = False
    return pa.table(
        {
            "vec_id": members["vec_id"],
            "vector": members["vector"],
            "parent": members["node"],
            "branch": branches,
            "distance": distances,
            "centre": pa.array(list(centres)).take(pa.array(nearest, mask=is_repeat)),
        }
    )


def _expand_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    pairs = pairs.select(
        F.col("a.node").alias("a_parent"), F.col("b.node").alias("b_parent")
    )
    for side in "ab":
        child = F.struct(*[name for name in children.columns if name != "parent"])
        pairs = pairs.join(
            children.select(F.col("parent").alias(f"{side}_parent"), child.alias(side)),
            f"{side}_parent",
        )
    return pairs.filter("a_parent <> b_parent OR a.node <= b.node")


def _filter_nearby_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Keep node pairs ``a, b`` whose bounding balls are within ``max_distance``.

    The added ``farthest`` column is an upper bound on the distance between their members.
    """
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    radius_sum = F.col("a.radius") + F.col("b.radius")
    sides = [F.col(side).dropFields("centre").alias(side) for side in "ab"]
    return pairs.filter(
        distance - radius_sum <= max_distance + DISTANCE_TOLERANCE
    ).select(*sides, (distance + radius_sum).alias("farthest"))


def _count_clique_links(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``vec_id, n_links, peer`` for fully linked leaf pairs, without comparing vectors."""
    link_counts = pairs.selectExpr(
        "a.node", "b.size - int(a.node = b.node) AS n_links"
    ).unionByName(
        pairs.filter("a.node <> b.node").selectExpr("b.node", "a.size AS n_links")
    )
    leaf_degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    member_links = skew_aware_join(
        members.select("vec_id", "node", "anchor"), leaf_degrees, "node", "vec_id"
    )
    anchor_links = pairs.selectExpr(
        "a.anchor AS vec_id", "0L AS n_links", "b.anchor AS peer"
    )
    return member_links.selectExpr("vec_id", "n_links", "anchor AS peer").unionByName(
        anchor_links
    )


def _count_links_by_traversal(
    members: DataFrame, pairs: DataFrame, threshold: float, leaf_rows: int
) -> DataFrame:
    """Return ``vec_id, n_links, peer`` for leaf pairs that require dual-tree traversal.

    One tree is built per block, which is a leaf or a slice of a large leaf.
    """
    blocks = members.select(
        F.concat_ws("#", "node", _assign_slice(leaf_rows)).alias("block"),
        "vec_id",
        "vector",
    )
    schema = (
        "block string, vec_id long, vector array<double>, position long, depth long"
    )
    trees = stored(
        map_groups(blocks, ["block"], partial(_build_tree, threshold), schema), "trees"
    )
    tiles = (
        pairs.withColumn("i", _explode_slices("a.size", leaf_rows))
        .withColumn("j", _explode_slices("b.size", leaf_rows))
        .filter("a.node <> b.node OR i <= j")
        .selectExpr(
            "concat_ws('#', a.node, i) AS first", "concat_ws('#', b.node, j) AS second"
        )
        .selectExpr("*", "explode(array_distinct(array(first, second))) AS block")
    )
    traverse = partial(_traverse, threshold)
    return map_groups(
        trees.join(tiles, "block"),
        ["first", "second"],
        traverse,
        "vec_id long, n_links long, peer long",
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _build_tree(threshold: float, block: pa.Table) -> dict:
    order, depths = arrange(_to_matrix(block["vector"]), threshold)
    columns = {name: block[name].take(order) for name in ("block", "vec_id", "vector")}
    return columns | {"position": np.arange(len(order)), "depth": depths}


def _traverse(threshold: float, tile: pa.Table) -> dict:
    """Count each vector's links across a tile's two blocks, or within the block if there is only one.

    ``peer`` is the smallest id in the vector's connected component within the tile.
    """
    tile = tile.sort_by([("block", "ascending"), ("position", "ascending")])
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    depths = tile["depth"].to_numpy()
    split = np.flatnonzero(depths == 0)[-1]
    right_tree = CoverTree(vectors[split:], depths[split:], threshold)
    left_tree = (
        CoverTree(vectors[:split], depths[:split], threshold) if split else right_tree
    )

    # Record run boundaries in difference arrays; prefix sums then give the per-point values.
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    merge_deltas = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start, end, *right_bounds in left_tree.linked_runs(right_tree):
        left = (start, end)
        right = (right_bounds[0] + split, right_bounds[1] + split)
        for (low, high), neighbours in (
            [(left, right), (right, left)] if split else [(left, right)]
        ):
            np.add.at(link_deltas, low, neighbours[1] - neighbours[0])
            np.subtract.at(link_deltas, high, neighbours[1] - neighbours[0])
            np.add.at(merge_deltas, low, 1)
            np.subtract.at(merge_deltas, high - 1, 1)
        union_components(roots, left[0], right[0])
    merge_with_next = np.flatnonzero(np.cumsum(merge_deltas))
    union_components(roots, merge_with_next, merge_with_next + 1)
    n_links = np.cumsum(link_deltas[:-1]) - (0 if split else 1)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return {
        "vec_id": ids[n_links > 0],
        "n_links": n_links[n_links > 0],
        "peer": min_ids[roots][n_links > 0],
    }


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, and its near-duplicate cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))
