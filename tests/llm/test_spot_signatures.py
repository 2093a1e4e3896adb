import re
from itertools import combinations
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    brute_force_components,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)
from thermolake.llm import duplicates
from thermolake.llm.duplicates import cluster_duplicates
from thermolake.llm.spot_signatures import SpotSignatures


def reference_signatures(text, spots):
    words = re.findall(r"\w+", text.lower())

    def build_chain(position):
        content_words = [
            word for word in words[position + 1 :] if word not in spots.anchors
        ]
        return (
            words[position],
            *content_words[spots.distance - 1 :: spots.distance][: spots.chain_length],
        )

    chains = {build_chain(position) for position in range(len(words))}
    return {
        chain for chain in chains if chain[0] in spots.anchors and chain[1:]
    } or chains


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def collect_fingerprints(df, spots=SpotSignatures()):
    return collect_by_doc_id(
        df.withColumn("fingerprint", spots.fingerprint("text")), "fingerprint"
    )


@pytest.mark.parametrize(
    "spots", [SpotSignatures(), SpotSignatures(distance=2, chain_length=2)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, spots):
    rng = Random(1)
    texts = [generate_text(rng, num_words) for num_words in range(20, 200, 10)]
    other_texts = [apply_random_edits(rng, text, 6) for text in texts]
    texts += ["", "", "kora mune sal", "ends with the"]
    other_texts += ["", "the end", "kora mune sal vo pi", "Ends with THE!"]
    similarity = spots.likeness("first", "second")
    pairs_df = documents(spark, texts, other=other_texts).withColumns(
        {"first": spots.fingerprint("text"), "second": spots.fingerprint("other")}
    )
    expected = [
        jaccard(reference_signatures(a, spots), reference_signatures(b, spots))
        for a, b in zip(texts, other_texts)
    ]
    assert collect_by_doc_id(
        pairs_df.withColumn("likeness", similarity), "likeness"
    ) == pytest.approx(expected)


def test_fingerprint_ignores_navigation_menu_but_not_appended_sentence(spark):
    article = corpora.LONG_TEXT
    texts = [article, f"Home | News | Login\n{article}", f"{article} The very end."]
    original, with_menu, with_extra_sentence = collect_fingerprints(
        documents(spark, texts)
    )
    assert original == with_menu != with_extra_sentence


def test_prunes_pairs_by_length_ratio(spark):
    spots = SpotSignatures()
    short_text = "the a1 the a2 the a3 x z"
    short_fingerprint, long_fingerprint = collect_fingerprints(
        documents(spark, [short_text, f"{short_text} of b1 of b2 of b3"])
    )
    pair_df = spark.createDataFrame(
        [(short_fingerprint, long_fingerprint)], "a STRING, b STRING"
    )
    similarity_cols = [
        spots.likeness("a", "b", threshold) for threshold in (0.0, 0.5, 0.6)
    ]
    assert pair_df.select(*similarity_cols, spots.are_similar("a", "b")).first() == (
        0.5,
        0.5,
        0,
        False,
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_clusters_match_brute_force_connected_components(spark, threshold):
    rng = Random(2)
    spots = SpotSignatures(threshold=threshold)
    shared_prefix, texts = generate_text(rng, 80), []
    for original in [generate_text(rng, 150) for _ in range(4)]:
        texts += [
            apply_random_edits(rng, original, num_edits)
            for num_edits in range(0, 20, 2)
        ]
        texts += [original[:size] for size in (300, 500, 700, 800)]
    texts += [
        f"{shared_prefix} {generate_text(rng, num_words)}"
        for num_words in range(5, 100, 5)
    ]
    signature_pairs = combinations(
        enumerate(reference_signatures(text, spots) for text in texts), 2
    )
    edges = [
        (i, j)
        for (i, left), (j, right) in signature_pairs
        if jaccard(left, right) >= threshold
    ]
    actual = collect_by_doc_id(
        cluster_duplicates(documents(spark, texts), spots), "class_id"
    )
    assert actual == brute_force_components(len(texts), edges)


def test_shared_phrases_alone_do_not_create_candidate_pairs(spark, monkeypatch):
    rng = Random(3)
    phrases = [f"the {' '.join(corpora.generate_words(rng, 3))}" for _ in range(400)]
    originals = [
        " ".join([*rng.sample(phrases, 12), generate_text(rng, 80)]) for _ in range(150)
    ]
    texts = originals + [f"{original} of one more thing" for original in originals[:50]]
    candidate_pairs = []
    original_confirmed = duplicates._confirmed

    def record_candidates(pairs, *args):
        candidate_pairs.extend(sorted(pair) for pair in pairs.collect())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(duplicates, "_confirmed", record_candidates)
    actual = collect_by_doc_id(
        cluster_duplicates(documents(spark, texts), SpotSignatures()), "class_id"
    )
    assert actual == [*range(150), *range(50)]
    assert sorted(candidate_pairs) == [[doc_id, 150 + doc_id] for doc_id in range(50)]


def test_duplicate_doc_id_is_matched_on_both_texts(spark):
    rng = Random(4)
    first_text, second_text, unrelated_text = (
        generate_text(rng, 150) for _ in range(3)
    )
    rows = [
        (1, first_text),
        (1, second_text),
        (2, f"{first_text} Too"),
        (3, f"{second_text} Too"),
        (None, second_text),
    ]
    clusters_df = cluster_duplicates(
        corpora.rows(spark, rows + [(4, unrelated_text)] * 2), SpotSignatures()
    )
    expected = [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (None, 1)]
    assert (
        corpora.sort_rows(clusters_df.select("doc_id", "class_id").collect())
        == expected
    )


def test_fingerprint_handles_edge_case_rows_and_empty_input(spark):
    fingerprints = collect_fingerprints(corpora.create_edge_case_documents(spark))
    assert len(fingerprints) == len(corpora.EDGE_CASE_ROWS)
    assert fingerprints[:2] == ["", ""]
    assert len(set(fingerprints)) == len(corpora.EDGE_CASE_TEXTS) - 1
    assert collect_fingerprints(documents(spark, [])) == []
