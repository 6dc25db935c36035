"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tonelake.llm import decontamination
from tonelake.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tonelake.llm.jobs import benchmark_overlaps
from tonelake.session import session_settings

ITEM = [f"word{number}" for number in range(13)]


def items(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for item_pos, word in enumerate(item_words):
        item_positions[word].append(item_pos)
    for doc_pos, word in enumerate(doc_words):
        for item_pos in item_positions.get(word, ()):
            diagonals[doc_pos - item_pos].append(item_pos)
    return any(
        last - first < 13
        for matches in diagonals.values()
        for first, last in zip(matches, matches[10:])
    )


def expected_overlaps(
    doc_words: list[str], benchmark: list[tuple[int, list[str]]]
) -> dict[int, int]:
    """Map each overlapping item's id to its highest count of matching words in any window."""
    counts_by_item = defaultdict(list)
    for item_id, item_words in benchmark:
        min_matches = math.ceil(min(13, len(item_words)) * 11 / 13)
        for shift in range(-len(item_words), len(doc_words)):
            aligned = enumerate(item_words, shift)
            matches = [
                pos
                for pos, word in aligned
                if 0 <= pos < len(doc_words) and doc_words[pos] == word
            ]
            for start in (
                range(-12, len(doc_words)) if len(matches) >= min_matches else ()
            ):
                count = sum(start <= pos < start + 13 for pos in matches)
                if count >= min_matches:
                    counts_by_item[item_id].append(count)
    return {item_id: max(counts) for item_id, counts in counts_by_item.items()}


def test_overlap_job_matches_brute_force(spark, test_data):
    benchmark = [
        words(text)
        for (text,) in load_test_rows(test_data, "benchmark", "text", scale="sf0.001")
    ]
    docs = [
        (doc_id, words(text))
        for doc_id, text in load_test_rows(
            test_data, "documents", "doc_id", "text", scale="sf0.001"
        )
    ]
    expected = [
        (doc_id, sum(has_overlap(doc_words, item) for item in benchmark))
        for doc_id, doc_words in docs
    ]
    report = benchmark_overlaps(spark, str(test_data / "sf0.001"))
    assert any(count for _, count in expected)
    assert collect_sorted_tuples(
        report, "doc_id", "n_items", "contaminated"
    ) == sort_rows((*row, row[1] > 0) for row in expected)


@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_overlap_allows_two_substitutions_but_not_three(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    edited = (
        " ".join("other" if pos in positions else word for pos, word in enumerate(ITEM))
        for positions in substitutions
    )
    rows = [
        (n, f"{generate_text(n, n % 9)} {text} {generate_text(-n, n % 7)}")
        for n, text in enumerate(edited)
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), items(spark, [(1, " ".join(ITEM))])
    )
    expected = [
        (n, 1, 13 - len(positions))
        for n, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert collect_sorted_tuples(
        overlaps_df, "doc_id", "item_id", "equal_words"
    ) == sort_rows(expected)


def test_handles_edge_case_rows_short_items_and_shared_passages(spark):
    passage = " ".join(ITEM)
    short_item = "où est la très grande gare 12"
    benchmark = items(
        spark,
        [
            (5, passage),
            (4, passage),
            (4, passage),
            (None, short_item),
            (6, "One"),
            (7, None),
        ],
    )
    contaminated_rows = [
        (1, "!! ".join(ITEM).upper()),
        (None, f"x {short_item} y"),
        (None, f"x {short_item} y"),
        (907, passage),
        (5, short_item.replace("12", "13")),
    ]
    partial_matches = [
        (2, " ".join(ITEM[:7])),
        (3, " ".join(ITEM[7:])),
        (4, short_item.replace("e 12", " 3")),
    ]
    docs = documents(
        spark, [*edge_case_rows(), *contaminated_rows, *partial_matches], partitions=1
    )
    report = contamination_report(docs, benchmark)
    assert report.count() == docs.count()
    actual = collect_sorted_tuples(
        report.filter("contaminated"),
        "doc_id",
        "n_items",
        "first_item_id",
        "equal_words",
    )
    short_item_matches = [
        (5, 1, None, 6),
        (903, 1, 6, 1),
        (None, 1, None, 7),
        (None, 1, None, 7),
    ]
    assert actual == sort_rows([(1, 2, 4, 13), (907, 2, 4, 13), *short_item_matches])
    clean_rows = [row for row in edge_case_rows() if row != (903, "One")]
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_tuples(documents(spark, [*clean_rows, *partial_matches]))


def test_substitution_tolerance_scales_with_short_item_length(spark):
    benchmark = [(n, [f"item{n}word{pos}" for pos in range(n)]) for n in range(1, 14)]
    edited = [
        ["other" if pos in positions else word for pos, word in enumerate(item)]
        for n, item in benchmark
        for count in range(3)
        for positions in combinations(range(n), count)
    ]
    truncated = [part for _, item in benchmark for part in (item[1:], item[:-1])]
    texts = list(enumerate(edited + truncated))
    expected = [
        (n, *overlap)
        for n, text in texts
        for overlap in expected_overlaps(text, benchmark).items()
    ]
    assert {(1, 1), (6, 6), (7, 6), (11, 10)} <= {overlap[1:] for overlap in expected}

    doc_rows, item_rows = (
        [(n, " ".join(text)) for n, text in rows] for rows in (texts, benchmark)
    )
    overlaps_df = find_overlaps(documents(spark, doc_rows), items(spark, item_rows))
    assert collect_sorted_tuples(
        overlaps_df, "doc_id", "item_id", "equal_words"
    ) == sort_rows(expected)


def test_scripts_without_spaces_are_compared_by_character(spark):
    item = "下列哪一种动物在冬天会进入长时间的休眠状态"
    texts = [f"请问{item}呢", f"请问{item.replace('冬', '夏')}呢", item[:10]]
    overlaps_df = find_overlaps(
        documents(spark, list(enumerate(texts))), items(spark, [(1, item)])
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "equal_words") == [
        (0, 13),
        (1, 12),
    ]


@pytest.mark.parametrize("crowd", [0, 3, 1_000])
def test_templated_item_overlaps_are_independent_of_seed_splitting(spark, crowd):
    rng = random.Random(5)

    def random_padding(max_words: int) -> list[str]:
        return rng.choices("abcdef", k=rng.randint(0, max_words))

    benchmark = [
        (n, random_padding(4) + ITEM[: rng.randint(7, 13)] + random_padding(4))
        for n in range(60)
    ]
    edited = (
        [rng.choice("xy") if rng.random() < 0.1 else word for word in item]
        for _, item in 3 * benchmark
    )
    texts = list(
        enumerate(random_padding(3) + text + random_padding(3) for text in edited)
    )
    expected = [
        (n, *overlap)
        for n, text in texts
        for overlap in expected_overlaps(text, benchmark).items()
    ]
    assert 100 < len({n for n, _, _ in expected}) < len(texts)

    doc_rows, item_rows = (
        [(n, " ".join(text)) for n, text in rows] for rows in (texts, benchmark)
    )
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        overlaps_df = find_overlaps(
            documents(spark, doc_rows), items(spark, item_rows), crowd=crowd
        )
        assert collect_sorted_tuples(
            overlaps_df, "doc_id", "item_id", "equal_words"
        ) == sort_rows(expected)
        report = contamination_report(
            documents(spark, doc_rows), items(spark, item_rows), crowd=crowd
        )
        item_ids_by_doc = {
            n: [item_id for doc_id, item_id, _ in expected if doc_id == n]
            for n, _ in texts
        }
        assert collect_sorted_tuples(
            report, "doc_id", "n_items", "first_item_id"
        ) == sort_rows(
            (n, len(ids), min(ids, default=None)) for n, ids in item_ids_by_doc.items()
        )


def test_shared_context_matches_every_item_containing_it(spark):
    context = " ".join(ITEM)
    unrelated_text = generate_text(1, 20)
    questions = [(n, f"{context} question{n} about{n} it{n}") for n in range(500)]
    benchmark = items(spark, [*questions, (500, context), (None, unrelated_text)])
    docs = documents(spark, [(1, context), (2, f"{questions[7][1]} {unrelated_text}")])
    report = contamination_report(docs, benchmark)
    assert collect_sorted_tuples(report, "doc_id", "n_items", "first_item_id") == [
        (1, 501, 0),
        (2, 502, 0),
    ]


def test_seed_fan_out_is_bounded_when_many_items_share_a_phrase(spark):
    phrase = " ".join(ITEM[:9])
    benchmark = [
        (n, f"{generate_text(n, 5)} {phrase} {generate_text(-n, 5)}")
        for n in range(1, 300)
    ]
    index, *_ = decontamination._build_seed_index(
        items(spark, benchmark), OverlapRule(), crowd=8
    )
    assert index.groupBy("seed").count().filter("count > 8").isEmpty()


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))
    assert OverlapRule(window=8, substitutions=0, masks=("11111111",)).width == 8


def test_handles_empty_corpus_and_empty_benchmark(spark):
    rows = [(1, " ".join(ITEM))]
    assert drop_contaminated(documents(spark, []), items(spark, rows)).isEmpty()
    assert drop_contaminated(documents(spark, rows), items(spark, [])).count() == 1
