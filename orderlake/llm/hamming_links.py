"""Link fingerprints within a small Hamming distance using a distributed Gray-order index.

Fingerprints are sorted by Gray rank and range-partitioned into shards, each a subtree of the index.
The shard roots form a top-level tree that routes each fingerprint to the shards that may contain a
neighbour. Range partitioning keeps the shards balanced even when the fingerprints are skewed.

A tree prunes best on its leading bits. Two fingerprints within ``d`` bits match in one of ``d + 1``
blocks, so one tree is built per block, with the bits rotated to put that block first. Nearly every
fingerprint is then routed only to its own shard, regardless of the number of shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import store, task_count
from orderlake.llm.gray_index import BITS, GrayIndex, gray_rank

Batches = Iterator[pa.RecordBatch]

SHARD_SIZE = 1 << 16
# Past this limit shards grow in size rather than number, keeping the top-level trees below 8 MB.
MAX_SHARDS = 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges for a materialized table of distinct ``fingerprint`` values.

    The result has the same connected components as the graph of all pairs within ``max_distance``
    bits, but fewer edges.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    block = BITS // (max_distance + 1)
    rotations = [block * i for i in range(max_distance + 1)]
    shards = store(
        _build_shards(fingerprints, rotations, shard_size), "fingerprint-shards"
    )
    roots = shards.drop("members").toArrow().sort_by("shard")
    roots = {name: roots[name].to_numpy() for name in roots.column_names}
    routed_queries = shards.select("turn", "shard", "members").mapInArrow(
        partial(_route_to_shards, roots, max_distance, block),
        "turn int, shard long, visitors array<long>",
    )
    return routed_queries.join(
        shards.select("turn", "shard", "members"), ["turn", "shard"]
    ).mapInArrow(
        partial(_find_shard_edges, max_distance, block), "node long, other long"
    )


def _build_shards(
    fingerprints: DataFrame, rotations: list[int], shard_size: int
) -> DataFrame:
    n_codes = fingerprints.count() * len(rotations)
    n_shards = min(
        task_count(fingerprints.sparkSession, n_codes, shard_size), MAX_SHARDS
    )
    rotated = F.expr(f"(fingerprint << turn) | (fingerprint >>> ({BITS} - turn))")
    return (
        fingerprints.select("fingerprint", F.explode(F.lit(rotations)).alias("turn"))
        .select("turn", rotated.alias("code"), gray_rank(rotated).alias("rank"))
        .repartitionByRange(n_shards, "turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .mapInArrow(
            _pack_shards,
            "turn int, shard long, pattern long, mask long, members array<long>",
        )
    )


def _pack_shards(batches: Batches) -> Batches:
    """Yield one shard per rotation in a sorted partition, using its first rank as the shard ID."""
    if not (batches := list(batches)):
        return
    rotations, codes, ranks = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    for rotation in np.unique(rotations):
        selected = rotations == rotation
        pattern, mask = GrayIndex(codes[selected].view(np.uint64)).root
        yield pa.record_batch(
            {
                "turn": rotations[selected][:1],
                "shard": ranks[selected][:1],
                "pattern": pattern.view(np.int64),
                "mask": mask.view(np.int64),
                "members": [codes[selected]],
            }
        )


def _route_to_shards(
    roots: dict[str, np.ndarray], max_distance: int, block: int, batches: Batches
) -> Batches:
    """Route each code to its own shard and to any later shards not pruned by the top-level tree."""
    trees = {}
    for rotation in np.unique(roots["turn"]):
        selected = roots["turn"] == rotation
        tree = GrayIndex(
            roots["pattern"][selected].view(np.uint64),
            roots["mask"][selected].view(np.uint64),
        )
        trees[rotation] = tree, roots["shard"][selected]
    for rotation, shard, members in _rows(batches):
        tree, shard_ids = trees[rotation.as_py()]
        codes = _to_uint64_array(members)
        for query_indices, leaves in tree.search(codes, max_distance, block):
            targets = shard_ids[leaves]
            for target in np.unique(targets[targets >= shard.as_py()]):
                queries = codes[query_indices[targets == target]].view(np.int64)
                yield pa.record_batch(
                    {"turn": [rotation], "shard": [target], "visitors": [queries]}
                )


def _find_shard_edges(max_distance: int, block: int, batches: Batches) -> Batches:
    for rotation, _, queries, members in _rows(batches):
        rotation = rotation.as_py()
        queries = _to_uint64_array(queries)
        members = _to_uint64_array(members)
        for query_indices, leaves in GrayIndex(members).search(
            queries, max_distance, block
        ):
            edges = np.stack([queries[query_indices], members[leaves]])
            edges = edges[:, edges[0] != edges[1]]
            src, dst = _to_star_edges(
                ((edges >> rotation) | (edges << (BITS - rotation) % BITS)).view(
                    np.int64
                )
            )
            yield pa.record_batch({"node": src, "other": dst})


def _to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parents]
    return nodes[is_child], nodes[parents][is_child]


def _rows(batches: Batches) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def _to_uint64_array(list_scalar: pa.ListScalar) -> np.ndarray:
    return list_scalar.values.to_numpy().view(np.uint64)
