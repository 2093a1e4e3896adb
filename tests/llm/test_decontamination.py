import re
from itertools import product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents
from thermolake.llm.decontamination import (
    find_matches,
    find_longest_matches,
    drop_contaminated,
    count_contaminated_words,
)
from thermolake.llm.suffix_array import SENTINEL, SuffixArray


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(text, items, window):
    matches, doc_words = [], words(text)
    for item_id, item in enumerate(map(words, items)):
        for start, item_start in product(range(len(doc_words)), range(len(item))):
            length = len(commonprefix([doc_words[start:], item[item_start:]]))
            extends_left = (
                start and item_start and doc_words[start - 1] == item[item_start - 1]
            )
            if length >= min(window, len(item)) and not extends_left:
                matches.append((start, length, item_id, item_start))
    return sorted(matches)


def generate_repetitive_texts(rng, count, word_limit):
    vocabulary = ["a", "A,", "b", "b"] * 8 + ["é", "É", "7", "rare_word"]
    sizes = (rng.randrange(word_limit) for _ in range(count))
    return [" ".join(rng.choices(vocabulary, k=size)) for size in sizes]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_sentinel(symbols):
    symbols = [*symbols, SENTINEL]
    starts = SuffixArray(np.array(symbols)).starts.tolist()
    suffixes = [symbols[start : symbols.index(SENTINEL, start)] for start in starts]
    assert suffixes == sorted(suffixes)
    assert sorted(starts) == np.flatnonzero(symbols).tolist()


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 2**20), (4, 150)])
def test_find_matches_agrees_with_brute_force(spark, window, block_bytes):
    rng = Random(window)
    texts = generate_repetitive_texts(rng, 60, 60)
    items = [*generate_repetitive_texts(rng, 12, 30), "b é a", None]
    actual = find_matches(
        documents(spark, texts), benchmark(spark, items), window, block_bytes
    )
    actual = (
        actual.withColumn("hit", count_contaminated_words()).orderBy("doc_id").collect()
    )
    for row, text in zip(actual, texts, strict=True):
        expected = brute_force_matches(text, items, window)
        covered = {
            offset
            for start, size, *_ in expected
            for offset in range(start, start + size)
        }
        assert (row.n_words, row.matches, row.hit) == (
            len(words(text)),
            expected,
            len(covered),
        )
    assert any(match.length > window for row in actual for match in row.matches)


def test_finds_longest_match_per_suffix_across_shards(spark):
    rng = Random(1)
    texts = generate_repetitive_texts(rng, 40, 40)
    items = [*generate_repetitive_texts(rng, 6, 30), "a unseen b"]
    actual = find_longest_matches(
        documents(spark, texts), benchmark(spark, items), 100
    ).collect()
    suffixes = [
        words(text)[start:] for text in texts for start in range(len(words(text)))
    ]
    expected = {
        (item_id, start): length
        for item_id, item in enumerate(map(words, items))
        for start in range(len(item))
        if (
            length := max(
                len(commonprefix([item[start:], suffix])) for suffix in suffixes
            )
        )
    }
    assert {(row.item_id, row.item_word): row.length for row in actual} == expected
    for item_id, start, length, doc_id, doc_start in actual:
        assert (
            words(texts[doc_id])[doc_start:][:length]
            == words(items[item_id])[start:][:length]
        )


def test_ignores_nine_word_overlaps_and_matches_spanning_documents(spark):
    item = [f"w{index}" for index in range(12)]
    texts = [
        " ".join(item[:9]),
        " ".join(item[9:]),
        "So: " + "\n".join(item[2:]).upper(),
    ]
    clean_df = drop_contaminated(
        documents(spark, texts).coalesce(1), benchmark(spark, [str(item)])
    )
    assert collect_by_doc_id(clean_df, "text") == texts[:2]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = corpora.create_edge_case_documents(spark)
    last_words = " ".join(corpora.LONG_TEXT.split()[-10:])
    items = [
        ("end", last_words),
        ("end", last_words),
        (None, "ONE"),
        ("loop", "again " * 30),
    ]
    items = spark.createDataFrame(
        [*items, ("null", None), ("dots", "...")], ["item_id", "text"]
    )
    matches_df = find_matches(
        docs, corpora.with_clashing_columns(items), block_bytes=100
    )
    actual = (
        matches_df.select("doc_id", count_contaminated_words())
        .where("size(matches) > 0")
        .collect()
    )
    expected = [(5, 1), (5, 1), (None, 1), (8, 20_000), (9, 10)]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)

    for block_bytes in (100, 2**20):
        clean_df = drop_contaminated(docs, items, block_bytes=block_bytes)
        assert clean_df.columns == docs.columns
        assert collect_by_doc_id(clean_df, "text") == [
            *corpora.EDGE_CASE_TEXTS[:5],
            *corpora.EDGE_CASE_TEXTS[6:8],
            None,
        ]


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark, capsys):
    drop_contaminated(documents(spark, ["a b", "c"]), benchmark(spark, ["c"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, ["a", None]), benchmark(spark, [])).count()
        == 2
    )
    assert find_matches(documents(spark, []), benchmark(spark, ["a"])).isEmpty()
