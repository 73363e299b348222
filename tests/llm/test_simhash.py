import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderlake.frames import create_local_df
from orderlake.llm.gray_index import GrayIndex, gray_rank
from orderlake.llm.hamming_links import find_hamming_edges
from orderlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
)

UINT64_MASK = (1 << 64) - 1


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def components(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_near_pairs(codes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random walks of a few bit flips per step, plus a cluster with a third of the codes."""
    rng = random.Random(seed)

    def flip_bits(code: int, max_bits: int) -> int:
        return code ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    codes = [0, UINT64_MASK, 1 << 63]
    for _ in range(400):
        codes.append(
            flip_bits(codes[-1], 4) if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return sorted({*codes, *(flip_bits(codes[-1], 3) for _ in range(200))})


def corpus() -> list[tuple]:
    words = generate_text(1, 4000).split()
    near_duplicates = [" ".join(words[6 * step :]) for step in range(12)]
    texts = [
        *near_duplicates,
        generate_text(2, 50),
        generate_text(2, 50).replace("b", "B").replace(" ", "\n "),
        "a b",
    ]
    return [*enumerate(texts), *edge_case_rows()]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, (1 << 63) - 1, 1 << 63, UINT64_MASK]
    codes_df = create_local_df(
        spark, [(signed(n ^ n >> 1),) for n in ranks], "code long"
    )
    assert codes_df.select(gray_rank(codes_df.code)).collect() == [
        (signed(n),) for n in ranks
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_index_search_matches_brute_force(distance):
    codes = np.array(generate_clustered_fingerprints(distance), np.uint64)
    actual = {
        pair
        for batch in GrayIndex(codes).search(codes, distance)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= distance))
    )


@pytest.mark.parametrize(("distance", "shard_size"), [(0, 100), (2, 40), (3, 10_000)])
def test_hamming_edges_preserve_connected_components_across_shards(
    spark, distance, shard_size
):
    codes = list(map(signed, generate_clustered_fingerprints(7)))
    fingerprints_df = create_local_df(
        spark, [(code,) for code in codes], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, shard_size).collect()
    assert components(codes, edges) == components(
        codes, brute_force_near_pairs(codes, distance)
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rows = corpus()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    codes = {code for _, code in fingerprints}
    groups = components(codes, brute_force_near_pairs(codes, 2))
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(code: int) -> int | None:
        return min(
            (n for n, c in fingerprints if c in groups[code] and n is not None),
            default=None,
        )

    input_df = documents(spark, rows)
    expected = [(doc_id, code, get_min_doc_id(code)) for doc_id, code in fingerprints]
    assert collect_rows(near_duplicate_groups(input_df)) == sort_rows(expected)

    result_df = drop_near_duplicates(input_df)
    results = result_df.collect()
    canonical_ids = [(get_min_doc_id(min(group)),) for group in set(groups.values())]
    assert sort_rows((row.doc_id,) for row in results) == sort_rows(canonical_ids)
    assert_preserves_columns(result_df, input_df, results)
