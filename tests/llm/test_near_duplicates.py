"""Tests for SimHash grouping and the pigeonring search against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_docs_with_invalid_ids,
)
from tests.support import frame
from wristwise.llm import simhash
from wristwise.llm.pigeonring import (
    FULL_MASK,
    build_chain_keys,
    find_near_duplicate_edges,
    build_ring_segments,
)
from wristwise.operators.components import spanning_stars


@pytest.mark.parametrize("free_bits", [FULL_MASK, 0xFF00FF00FFFF0000, 0xF0F0, 0b1111])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_distance_share_a_chain_key(free_bits, distance):
    masks = np.array(
        [
            mask
            for _, mask in build_chain_keys(
                build_ring_segments(free_bits, distance), distance
            )
        ],
        np.uint64,
    )
    bits = [1 << bit for bit in range(64) if free_bits >> bit & 1]
    diff_masks = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bits, distance)], np.uint64
    )
    assert masks.all()
    assert (diff_masks[:, None] & masks == 0).any(axis=1).all()


def test_chain_keys_for_distance_three_have_32_bits():
    assert [
        mask.bit_count()
        for _, mask in build_chain_keys(build_ring_segments(FULL_MASK, 3), 3)
    ] == [32] * 24


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1024), (3, 40), (5, 1024)])
def test_edges_give_same_components_as_all_pairs(spark, distance, bucket_size):
    """Cover pairs just within and just beyond the distance, and a dense cluster that differs in only 20 bits."""
    rng = np.random.default_rng(distance)

    def flip_bits(value, n_bits):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(64, n_bits, replace=False)
        )

    centres = rng.integers(0, 2**64, 200, np.uint64).tolist()
    dense_cluster = (
        centres[0] ^ low_bits for low_bits in rng.integers(0, 2**20, 400).tolist()
    )
    values = {
        *centres,
        *dense_cluster,
        *(flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)),
    }
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        frame(spark, list(zip(values)), "fingerprint long"), distance, bucket_size
    ).toArrow()
    star_edges = spanning_stars(
        {name: edges[name].to_numpy() for name in ("node", "other")}
    )
    components = dict(zip(values, values)) | dict(
        zip(star_edges["node"].tolist(), star_edges["other"].tolist())
    )
    assert components == brute_force.connected_components(
        dict(zip(values, values)), distance
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_LINKS", 10)
    base_words = generate_prose(900, 0).split(" ")
    long_text = generate_prose(30_000, 1)
    variants = [
        " ".join([*base_words[:pos], "changed", *base_words[pos + 1 :]])
        for pos in range(0, 800, 20)
    ]
    texts = [
        *variants,
        long_text,
        long_text.upper(),
        *(generate_prose(50, seed) for seed in range(2, 30)),
        "two words",
        *EDGE_CASE_TEXTS,
        "É é İ",
    ]
    rows = collect_by_id(
        simhash.find_near_duplicate_groups(documents(spark, texts, first_id=-5))
    )
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in enumerate(texts, -5)
    }
    components = brute_force.connected_components(fingerprints, 3)
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == components
    assert len(set(components.values())) + 10 < len(set(fingerprints.values()))


def test_rows_with_invalid_ids_are_grouped_and_deduplicated(spark):
    docs = create_docs_with_invalid_ids(spark, "Some text")
    groups_df = (
        simhash.find_near_duplicate_groups(docs)
        .orderBy("doc_id", "component_id")
        .drop("fingerprint")
    )
    assert list(map(tuple, groups_df.collect())) == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert simhash.drop_near_duplicates(docs).collect() == docs.where(
        "doc_id = 1"
    ).take(1)


def test_empty_table_returns_no_rows(spark):
    assert collect_by_id(simhash.find_near_duplicate_groups(documents(spark, []))) == {}
