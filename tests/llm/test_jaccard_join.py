"""Test the similarity join against a brute-force comparison of all document pairs. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import duckdb
import pytest

from patientfold import plain_sql
from patientfold.llm import signature_linking, tables
from patientfold.llm.jaccard_join import find_similar_pairs, cluster_similar_documents
from patientfold.llm.prefix_signatures import PrefixScheme
from patientfold.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset, find_connected_components


def shingles(text, size):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def reference_clusters(rows, size=5, percent=80):
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in sets.items()
    ]


def apply_random_edits(rng, words, n_edits, vocabulary):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.sample(
            vocabulary, rng.randrange(2)
        )
    return words


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (3, 8), (2, 4, 8)])
def test_similar_sets_always_share_a_signature_within_size_bounds(
    percent, class_limits
):
    rng = random.Random(percent)
    scheme = PrefixScheme(percent, class_limits)
    for size in (1, 2, 5, 8, 15, 17, 31, 34, 62, 70, 130):
        keep_prob = (100 + percent) / 200
        sets = [
            {token for token in range(size) if rng.random() < keep_prob}
            | {rng.randrange(-9, 1)}
            for _ in range(14)
        ]
        doc_freq = Counter(token for tokens in sets for token in tokens)
        hashes = {token: rng.getrandbits(64) - 2**63 for token in doc_freq}
        shared_tokens = [
            sorted(
                (doc_freq[token], hashes[token])
                for token in tokens
                if doc_freq[token] > 1
            )
            for tokens in sets
        ]
        signatures = [
            scheme.signatures(
                len(tokens), [t for _, t in ordered], [n for n, _ in ordered]
            )
            for tokens, ordered in zip(sets, shared_tokens)
        ]
        for (a, sigs_a), (b, sigs_b) in combinations(zip(sets, signatures), 2):
            if 100 * len(a & b) >= percent * len(a | b):
                assert any(
                    sigs_a[key] >= len(b) and sigs_b[key] >= len(a)
                    for key in sigs_a.keys() & sigs_b.keys()
                )


def test_signatures_use_single_rare_tokens_and_pairs_of_frequent_tokens():
    rng = random.Random(14)
    tokens = [rng.getrandbits(63) for _ in range(100)]
    assert list(PrefixScheme().signatures(100, tokens, [2] * 100)) == tokens[:21]
    pair_signatures = PrefixScheme().signatures(100, tokens, [500] * 100)
    assert pair_signatures and set(pair_signatures) <= {
        a ^ b for a, b in combinations(tokens, 2)
    }


@pytest.mark.parametrize(
    ("session", "size", "scheme"),
    [("spark", 5, PrefixScheme()), ("cluster_like", 2, PrefixScheme(70, (2, 6)))],
)
def test_clusters_match_brute_force(request, monkeypatch, session, size, scheme):
    monkeypatch.setattr(
        tables, "BROADCAST_BYTES", -1 if session == "cluster_like" else 1 << 24
    )
    rng = random.Random(15)
    vocabulary, texts = generate_words(rng, 40), []
    for length in (3, 6, 9, 13, 20, 36, 68, 130, 260):
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randrange(2 + length // (3 * size)),
                    vocabulary,
                )
            )
        texts += [rng.choice([" ", "\n "]).join(words) for words in variants]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = reference_clusters(rows, size, scheme.percent)

    clusters = cluster_similar_documents(
        documents(request.getfixturevalue(session), rows), size, scheme
    )

    assert 30 < len({row[2] for row in expected}) < 300
    assert to_multiset(
        clusters.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)


def test_clustering_handles_edge_case_rows(spark):
    rng = random.Random(16)
    words = generate_words(rng, 14)
    long_doc = generate_words(rng, 40_000)
    boundary_texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        "ONE two\tThree four",
        "é",
        "É",
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                " ".join(long_doc),
                " ".join(["start", *long_doc[50:]]),
            ]
        )
    )
    docs = documents(
        spark, [*rows, *rows[-9:], (None, "a"), (len(rows) - 1, "smaller")]
    )
    clusters = cluster_similar_documents(
        with_conflicting_columns(docs, "digest", "label", "component_id")
    )
    assert to_multiset(
        clusters.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(reference_clusters(rows))
    assert cluster_similar_documents(documents(spark, [])).collect() == []


def test_pairs_and_link_counts_match_brute_force(cluster_like):
    rng = random.Random(26)
    vocabulary = generate_words(rng, 40)
    variants = [rng.choices(vocabulary, k=length) for length in (4, 30, 90, 200)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randrange(3), vocabulary)
        )
    rows = list(
        enumerate([*map(" ".join, variants), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingle_set)
        for doc_id, shingle_set in sets.items()
        if shingle_set
    }
    links = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(canonical_ids, 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    n_links = Counter(doc_id for link in links for doc_id in link)
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in links.items()
        if (a, b) == (canonical_ids[a], canonical_ids[b])
    ]

    docs = with_conflicting_columns(
        documents(cluster_like, [*rows, rows[0], (None, rows[1][1])]),
        "jaccard",
        "n_links",
    )
    pairs, members = find_similar_pairs(docs, scheme=PrefixScheme(80, (2, 6)))

    assert 50 < len(expected) < len(links)
    assert to_multiset(pairs) == to_multiset(expected)
    assert to_multiset(members) == to_multiset(
        (doc_id, canonical_ids.get(doc_id, doc_id), n_links[doc_id]) for doc_id in sets
    )
    assert [df.collect() for df in find_similar_pairs(documents(cluster_like, []))] == [
        [],
        [],
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs verified in each pass."""
    counts = []
    original_verify = signature_linking._verified

    def verify_spy(pairs, *args):
        counts.append(pairs.select("one.node", "other.node").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(signature_linking, "_verified", verify_spy)
    return counts


def test_large_cluster_without_hub_skips_most_comparisons(spark, compared):
    """Fill four template slots with every combination of values. Only texts that differ in one slot are linked."""
    template = generate_words(random.Random(23), 70)
    texts = [
        " ".join(
            f"gap{slot_values[i // 15]}" if i % 15 == 10 else word
            for i, word in enumerate(template)
        )
        for slot_values in product(range(8), repeat=4)
    ]
    assert to_multiset(
        cluster_similar_documents(documents(spark, enumerate(texts))).select(
            "component_id"
        )
    ) == {(0,): len(texts)}
    assert sum(compared) < len(texts) ** 2 / 2 / 10


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, compared):
    rng = random.Random(17)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 90)
    texts = [original] * 1000 + [
        [*original[: i % 119], f"edit{i}", *original[i % 119 + 1 :]]
        for i in range(1000)
    ]
    texts += [passage + generate_words(rng, 16, "0123456789xyz") for _ in range(1000)]

    clusters = cluster_similar_documents(
        documents(spark, enumerate(map(" ".join, texts)))
    )

    assert to_multiset(clusters.select("doc_id", "component_id")) == to_multiset(
        (i, 0 if i < 2000 else i) for i in range(3000)
    )
    assert sum(compared) < 6000


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(
            plain_sql.build_statement("near_duplicate_classes")
        ).fetchall()
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == to_multiset(
        expected
    )
