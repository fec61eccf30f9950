"""Test SimHash fingerprints, Hamming edges and connected components against brute force."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from harvestlens.llm.components import EDGE_SCHEMA, connected_components
from harvestlens.llm.hamming import covering_masks, find_hamming_edges
from harvestlens.llm.queries import near_duplicate_groups
from harvestlens.llm.simhash import drop_near_duplicates
from harvestlens.session import MAX_GROUP_ROWS
from tests.helpers import configured
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    count_values,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(radius):
    differences = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)
    ]
    differences = np.array(differences, np.uint64).view(np.int64)
    for matching_bits in (0, int(covering_masks(3)[4])):
        masks = covering_masks(radius, matching_bits)
        assert ((differences[:, None] & ~matching_bits & masks) == 0).any(axis=1).all()
        assert np.bitwise_count(masks.view(np.uint64)).min() >= 32


@pytest.mark.parametrize(
    "max_bucket", [1024, 16], ids=["small buckets", "crowded buckets"]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_bucket):
    rng, fingerprints = random.Random(10), set()
    for centre in (0, -1, 0x1234_5678_9ABC_DEF0):
        for _ in range(300):
            flipped_bits = rng.sample(range(63), rng.randint(2, 5))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = find_hamming_edges(fingerprints_df, 3, max_bucket).collect()
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert find_connected_components(fingerprints, edges) == expected
    assert 3 < len(set(expected.values())) < 300


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(11).sample(range(-1000, 1000), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:300])]
    edges += pairwise(sorted(nodes[300:]))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with configured(spark, {MAX_GROUP_ROWS: "60"}):
        actual = sorted(connected_components(edges_df).collect())
    roots = find_connected_components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rows = [
        (n, generate_prose(n % 4, 400) + " more" * (n // 4) + f" {n}")
        for n in range(60)
    ]
    rows += [
        (60, generate_prose(0, 400).title()),
        (61, "a " * 70_000),
        *make_edge_case_documents(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    doc_fingerprints = [(id_, fingerprint(text)) for id_, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    roots = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(roots.values())) < len(fingerprints) - 10

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            id_
            for id_, other in doc_fingerprints
            if roots[other] == roots[value] and id_ is not None
        ]
        return min(ids, default=None)

    expected = Counter(
        (id_, f"{value:016x}", get_min_doc_id(value)) for id_, value in doc_fingerprints
    )
    assert count_values(near_duplicate_groups(spark, str(tmp_path)), "*") == expected


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(n, 200) for n in range(3))
    originals = [(1, text_a), (1, text_b), (None, text_c), (7, None)]
    duplicates = [
        (1, text_a),
        (2, text_a + "\n"),
        (None, text_b),
        (None, text_c),
        (8, ""),
        (9, " "),
    ]
    docs_df = documents(spark, duplicates + originals)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and count_values(
        deduped_df, "doc_id", "text"
    ) == Counter(originals)
