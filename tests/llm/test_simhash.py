import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from spokehouse.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 2)
    )
    candidates = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), doc_fp in zip(rows, fingerprints):
        yield doc_id, doc_fp, min(
            (other_id for other_id, fp in candidates if fp in components[doc_fp]),
            default=None,
        )


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicate chains built from successive one-word edits, plus short texts and case variants."""
    words = generate_text(1, 600).split()
    revisions = []
    for step in range(60):
        words[step * 7] = f"changed{step}"
        revisions.append(" ".join(words))
    texts = [
        *revisions,
        "one",
        "One  two",
        "one\ttwo",
        "É",
        "é",
        generate_text(2, 70_000),
        *[generate_text(3, 40)] * 30,
    ]
    return (
        list(zip(random.Random(0).sample(range(500), len(texts)), texts))
        + make_edge_case_documents()
    )


def test_groups_match_brute_force_pairwise_comparison(strained, rows):
    assert to_multiset(near_duplicate_groups(documents(strained, rows))) == to_multiset(
        compute_expected_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (doc_id, fp)
        for doc_id, fp, component in compute_expected_clusters(rows)
        if doc_id == component
    }
    assert to_multiset(
        (row.doc_id, fingerprint(row.text)) for row in deduped_df.collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("distance, max_bucket", [(0, 256), (1, 2), (2, 8), (3, 256)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centres = [0, rng.getrandbits(64)]
    bits = [0, 3, 6, 12, 18, 24, 25, 30, 31, 36, 42, 48, 54, 60, 62, 63]
    bit_flips = (
        [1 << bit for bit in rng.sample(bits, rng.randrange(9))] for _ in range(400)
    )
    values = {
        to_signed_int64(reduce(xor, masks, rng.choice(centres))) for masks in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, distance, max_bucket).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    hashes = (
        documents(spark, [(1, "A  b\nÇ")])
        .select(simhash(col("text")), xxhash64(lit("a b Ç")))
        .first()
    )
    assert hashes[0] == hashes[1]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
