import random
from collections import defaultdict

import pytest

from tests.llm.corpus import ODD_TEXTS, documents, load_document_texts, words
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.repeats import remove_repeated_passages, find_repeated_passages
from viewlake.llm.suffixes import SuffixSampler
from viewlake.sources.literals import create_local_dataframe


def brute_force_repeated_passages(
    texts: dict[int, str | None], min_words: int
) -> list[tuple]:
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = (text or "").encode().split()
        for start in range(len(tokens) - min_words + 1):
            ngram_index[b" ".join(tokens[start : start + min_words])].append(
                (doc_id, start)
            )
    cross_doc_matches = [
        matches for matches in ngram_index.values() if matches[0][0] != matches[-1][0]
    ]
    windows = [
        (i, i == matches[0][0], start)
        for matches in cross_doc_matches
        for i, start in matches
    ]
    passages = []
    for doc_id, is_kept, start in sorted(windows):
        end = start + min_words
        if (
            passages
            and passages[-1][::3] == (doc_id, is_kept)
            and passages[-1][2] >= start
        ):
            start = passages.pop()[1]
        passages.append((doc_id, start, end, is_kept))
    return sorted(passages)


def test_finds_exact_boundaries_of_repeats_of_at_least_fifty_words(spark):
    long_passage = words(50, seed=0)
    short_passage = words(49, seed=1)
    texts = [
        " ".join([*words(10, 2), *long_passage, *words(30, 3), *short_passage]),
        "\n".join([*short_passage, *words(5, 4), *long_passage]),
        " ".join(3 * words(80, 5)),
    ]
    actual = collect_tuples(find_repeated_passages(documents(spark, texts)))
    assert actual == [(0, 10, 60, True), (1, 54, 104, False)]


@pytest.mark.parametrize("slice_rows", [2000, 3])
def test_small_vocabulary_texts_match_brute_force(spark, slice_rows):
    texts = [" ".join(words(seed * 3, seed, vocabulary=3)) for seed in range(40)]
    texts += [*ODD_TEXTS, "x " * 200, "y " + "x " * 9, "x y " * 50, "y x " * 7]
    passages_df = find_repeated_passages(
        documents(spark, texts), min_words=9, slice_rows=slice_rows
    )
    assert collect_tuples(passages_df) == brute_force_repeated_passages(
        dict(enumerate(texts)), 9
    )


def test_substrings_of_frequent_passage_match_brute_force(spark):
    passage = words(120, seed=0)
    rng = random.Random(0)
    spans = [sorted(rng.sample(range(121), 2)) for _ in range(400)]
    texts = [
        " ".join([*words(20, n % 150), *passage[start:end], *words(20, 1000 + n % 170)])
        for n, (start, end) in enumerate(spans)
    ]
    texts.append(" ".join([*words(70_000, seed=-1), *passage]))
    passages_df = find_repeated_passages(documents(spark, texts), slice_rows=10)
    assert collect_tuples(passages_df) == brute_force_repeated_passages(
        dict(enumerate(texts)), 50
    )


def test_sampler_retains_small_fraction_of_suffixes():
    assert (
        len(SuffixSampler(50).anchors(" ".join(words(20_000, 0))).position)
        < 20_000 / 12
    )


def test_passage_removal_keeps_one_copy_and_preserves_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " x\na b  c y"),
        (3, "b c d"),
        (4, None),
    ]
    rows += [(5, "p q r"), (5, "p q r"), (None, "a b c")]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "7 AS id", "8 AS spans", "9 AS row")
    deduplicated_df = remove_repeated_passages(
        docs, find_repeated_passages(docs, min_words=3)
    )
    expected = [*rows[:2], (2, " x\ny"), (3, ""), *rows[4:]]
    assert collect_tuples(deduplicated_df) == [(*row, 7, 8, 9) for row in expected]
    assert collect_tuples(find_repeated_passages(docs.limit(0))) == []


def test_job_matches_brute_force(spark):
    expected = brute_force_repeated_passages(load_document_texts("sf0.01"), 50)
    assert (
        expected
        and collect_tuples(queries.shared_passages(spark, data_dir("sf0.01")))
        == expected
    )
