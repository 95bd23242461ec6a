"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from bidloom.llm import jobs, sql
from bidloom.llm.jaccard import drop_near_copies, jaccard_components
from bidloom.llm.jaccard.voronoi import build_leaf_regions
from bidloom.llm.rows import MAX_BROADCAST_KEYS
from tests.comparison import collect_rows
from tests.llm.corpus import assert_matches_sql, documents, make_df, generate_words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard(texts, width, threshold):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold)):
            degrees[id_a], degrees[id_b] = degrees[id_a] + 1, degrees[id_b] + 1
            low, high = sorted((components[id_a], components[id_b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = generate_words(
            rng.random(), rng.randint(0, 1)
        )
    return edited


@pytest.fixture(scope="module")
def texts():
    """Generate a shuffled corpus with several patterns of duplication.

    It has a dense cluster, a long chain of overlapping texts, small clusters, exact duplicates,
    and otherwise unrelated texts that share a passage.
    """
    rng = random.Random(1)
    passage = generate_words("passage", 60)
    chain_words = generate_words("river", 700)
    dense_cluster = [
        apply_random_edits(rng, generate_words("tight", 120), rng.randint(0, 4))
        for _ in range(70)
    ]
    chain = [
        chain_words[start : start + rng.randint(95, 105)] for start in range(0, 600, 5)
    ]
    small_clusters = [
        apply_random_edits(
            rng, generate_words(cluster, 8 + 9 * cluster), rng.randint(0, 2)
        )
        for cluster in range(20)
        for _ in "abcd"
    ]
    shared_passage_docs = [passage + generate_words(f"own {i}", i) for i in range(50)]
    corpus = [
        " ".join(words)
        for words in dense_cluster + chain + small_clusters + shared_passage_docs
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.5), (5, 1.0)])
def test_counts_every_similar_pair_exactly_once(spark, texts, width, threshold):
    result_df = jaccard_components(
        documents(spark, enumerate(texts)), width=width, threshold=threshold
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == brute_force_jaccard(
        texts, width, threshold
    )


def test_deep_recursion_tiling_and_shuffle_joins_preserve_results(
    spark, texts, as_if_huge, configure
):
    configure(MAX_BROADCAST_KEYS.key, 0)
    result_df = jaccard_components(
        documents(spark, enumerate(texts)), leaf_size=2, task_size=10
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == brute_force_jaccard(
        texts, 5, 0.8
    )


def test_pivots_partition_wide_region_and_assign_each_similar_pair_to_one_leaf(spark):
    shingle_sets = [set(range(start, start + 100)) for start in range(0, 1_500, 3)]
    schema = "region long, size long, earlier array<long>, node long, copies long, load long, shingles array<long>"
    members_df = make_df(
        spark,
        schema,
        [
            (0, len(shingle_sets), [], node, 1, 1, sorted(shingles))
            for node, shingles in enumerate(shingle_sets)
        ],
    )

    leaves = {}
    for region, node, earlier in collect_rows(
        build_leaf_regions(members_df, 0.1, 40, 1_000), "region", "node", "earlier"
    ):
        leaves.setdefault(region, []).append((node, set(earlier)))

    candidate_pairs = [
        (a, b)
        for leaf in leaves.values()
        for (a, earlier_a), (b, earlier_b) in combinations(leaf, 2)
        if not earlier_a & earlier_b
    ]
    all_pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        (a, b)
        for (a, set_a), (b, set_b) in all_pairs
        if len(set_a & set_b) >= 0.9 * len(set_a | set_b)
    }
    assert similar_pairs <= set(candidate_pairs) and len(candidate_pairs) == len(
        set(candidate_pairs)
    )
    assert len(candidate_pairs) < len(shingle_sets) ** 2 / 2 / 4


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words("boundary", 23)
    docs = documents(
        spark, enumerate(" ".join(part) for part in (words, words[:20], words[4:]))
    )
    result_df = jaccard_components(docs, width=4, threshold=0.85)
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 16, 2, 0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_004))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A\tb"),
        (4, "A\tb"),
        (None, " a\x0bB "),
        (5, "É b"),
        (6, "é b"),
    ]
    docs = documents(
        spark, [*edge_cases, (7, "a\u00a0b"), (8, long_text), (9, f"{long_text} more")]
    )
    assert collect_rows(jaccard_components(docs), *RESULT_COLUMNS) == [
        (None, 1, 4, 2),
        *[(doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)],
        *[(4, 1, 4, 2)] * 2,
        *[(doc_id, 1, doc_id, 0) for doc_id in (5, 6, 7)],
        (8, 300_000, 8, 1),
        (9, 300_001, 8, 1),
    ]
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns and collect_rows(
        deduped_df, "doc_id"
    ) == [(doc_id,) for doc_id in range(1, 9)]


def test_job_matches_reference_sql(spark, week_dir):
    assert_matches_sql(
        jobs.near_copy_groups(spark, week_dir), sql.NEAR_COPY_GROUPS, week_dir
    )
