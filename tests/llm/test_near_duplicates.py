import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spudcast.llm import set_join
from spudcast.llm.components import connected_components
from spudcast.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from spudcast.llm.segments import Scheme, parity_sketch
from tests.llm.corpus import (
    VOCABULARY,
    collect_sorted_by_id,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_duplicates_brute_force(
    texts: list[str], threshold: str, shingle_size: int
) -> tuple[list, list]:
    """Return each text's ID, shingle count and component ID, and all pairs meeting the Jaccard threshold."""
    shingle_sets = []
    for text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    pairs = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left & right
        and Fraction(len(left & right), len(left | right)) >= Fraction(threshold)
    ]
    roots = find_component_roots(range(len(shingle_sets)), [pair[:2] for pair in pairs])
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    ], pairs


def apply_random_edits(
    tokens: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = rng.sample(
            VOCABULARY, rng.randrange(3)
        )
    return tokens


def test_groups_and_pairs_match_brute_force_near_threshold(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(set_join, "LANE_MEMBERS", 4)
    rng, texts = random.Random(3), []
    for seed, size in enumerate(
        [*range(1, 40), *range(60, 70), *range(100, 170, 4), 256, 512]
    ):
        longer = words(seed, size * 5 // 4 + 4 + seed % 2)
        texts += [longer[: size + 4], longer]
    for seed in range(100, 160):
        original = words(seed, rng.randrange(5, 300))
        for _ in range(3):
            texts.append(
                apply_random_edits(
                    original, rng.randrange(len(original) // 40 + 2), rng
                )
            )
    variants = [words(200, 150)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randrange(1, 6), rng)
        )
    shared_prefix_texts = [
        words(201, 60) + words(seed, seed % 14) for seed in range(300, 360)
    ]
    texts = [" ".join(text) for text in texts + variants + shared_prefix_texts]
    rng.shuffle(texts)

    expected_groups, pairs = find_duplicates_brute_force(texts, "0.8", 5)
    groups_df = near_duplicate_groups(create_numbered_documents(spark, texts))
    assert (
        collect_sorted_by_id(groups_df.select("doc_id", "n_shingles", "component_id"))
        == expected_groups
    )
    duplicate_ids = {right_id for _, right_id, jaccard in pairs if jaccard == 1}
    expected_pairs = [pair for pair in pairs if duplicate_ids.isdisjoint(pair[:2])]
    assert (
        sorted(
            find_near_duplicate_pairs(create_numbered_documents(spark, texts)).collect()
        )
        == expected_pairs
    )
    assert sum(jaccard == 0.8 for *_, jaccard in pairs) > 5


@pytest.mark.parametrize(
    ("threshold", "universe"), [("0.4", 150), ("0.8", 22), ("1", 22)]
)
def test_groups_match_brute_force_when_all_tokens_are_frequent(
    spark, threshold, universe
):
    rng = random.Random(5)
    token_sets = [
        rng.sample(VOCABULARY[:universe], rng.randrange(1, 15)) for _ in range(500)
    ]
    texts = [" ".join(tokens) for tokens in token_sets]
    groups_df = near_duplicate_groups(
        create_numbered_documents(spark, texts), float(threshold), shingle_words=1
    )
    expected_groups, _ = find_duplicates_brute_force(texts, threshold, 1)
    assert (
        collect_sorted_by_id(groups_df.select("doc_id", "n_shingles", "component_id"))
        == expected_groups
    )
    assert 1 < len({root for *_, root in expected_groups}) < len(texts)


def test_comparison_count_is_linear_for_large_group_spanning_two_bands(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = set_join._verified
    monkeypatch.setattr(
        set_join,
        "_verified",
        lambda *args: comparison_counts.append(args[0].count())
        or original_verify(*args),
    )
    texts = [
        f"{generate_text(0, 130)} {generate_text(seed, seed % 4 + 1)}"
        for seed in range(1, 1501)
    ]
    groups_df = near_duplicate_groups(create_numbered_documents(spark, texts)).select(
        "component_id", "group_size"
    )
    assert groups_df.distinct().collect() == [(0, 1500)]
    assert sum(comparison_counts) <= set_join.HUBS_PER_SET * len(texts)


def test_deduplication_handles_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    expected = {
        (1, None): (0, 1),
        (2, None): (0, 2),
        (3, " \t\n"): (0, 3),
        (4, "One  Two"): (1, 4),
        (5, "one\x0btwo"): (1, 4),
        (None, "one two"): (1, 4),
        (None, "nameless"): (1, None),
        (5, "É"): (1, 5),
        (6, "é"): (1, 6),
        (7, "one\xa0two"): (1, 7),
        (8, long_text): (119_996, 8),
        (9, long_text + " more"): (119_997, 8),
    }
    rows = [*expected, (1, None), (4, "One  Two"), (5, "one\x0btwo")]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    groups_df = near_duplicate_groups(docs).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert Counter(groups_df.collect()) == Counter(
        (row[0], *expected[row]) for row in rows
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = [
        row for row, (_, component_id) in expected.items() if row[0] == component_id
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        representatives
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(7)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 999) for leaf in range(700, 900)),
        (5, 5),
        (1000, 1000),
    ]
    edges += [(rng.randrange(200, 700), rng.randrange(200, 700)) for _ in range(250)]
    components_df = connected_components(
        documents(spark, edges * 2, "a bigint, b bigint").repartition(4)
    )
    roots = find_component_roots(range(1001), edges)
    assert sorted(components_df.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_parity_sketch_never_overestimates_symmetric_difference():
    tokens = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    for shift in (0, 1, 10, 100, 1000):
        differing_bits = parity_sketch(tokens[:2000]) ^ parity_sketch(
            tokens[shift : 2000 + shift]
        )
        assert (
            min(shift, 100)
            <= np.unpackbits(differing_bits.view(np.uint8)).sum()
            <= 2 * shift
        )


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        Scheme.of(threshold)
