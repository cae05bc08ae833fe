"""Test fuzzy line deduplication against brute-force pairwise edit distances in plain Python."""

from itertools import combinations
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from namepoll.llm import line_dedup
from namepoll.llm.line_dedup import (
    LineRules,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from namepoll.sources.buckets import BUCKET_ROWS_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_random_words,
    find_component_roots,
    make_documents_df,
)
from tests.support import assert_same_rows, create_session


def normalise_line(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, words, num_edits, vocabulary):
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = rng.choices(vocabulary, k=num_inserted)
    return words


def deduplicate_lines(spark, texts):
    return [
        text
        for _, text in sorted(
            drop_duplicate_lines(make_documents_df(spark, texts)).collect()
        )
    ]


def test_flags_all_but_first_line_of_each_cluster(strained_spark):
    rng, rules = Random(5), LineRules()
    base_lines = [make_random_words(rng, rng.randrange(3, 60)) for _ in range(12)]
    variants = [
        replace_random_words(rng, rng.choice(base_lines), rng.randrange(3))
        for _ in range(150)
    ]
    # Permutations of the same words share a bitmap, but only some of them are near-duplicates.
    shuffled = [rng.sample(base_lines[0], len(base_lines[0])) for _ in range(4)]
    variants += [
        words[shift:] + words[:shift] for words in shuffled for shift in range(0, 12, 2)
    ]
    rng.shuffle(variants)
    texts = [
        "\n".join(map(" ".join, variants[start : start + 4]))
        for start in range(0, len(variants), 3)
    ]
    texts += EDGE_CASE_TEXTS

    lines_by_position = {
        (doc_id, line_number): normalise_line(line)
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if normalise_line(line)
    }
    first_positions = {line: pos for pos, line in reversed(lines_by_position.items())}
    fuzzy_pairs = [
        (first_positions[a], first_positions[b])
        for a, b in combinations(first_positions, 2)
        if 5 * word_edit_distance(a, b) <= max(len(a), len(b))
    ]
    roots = find_component_roots(
        lines_by_position,
        fuzzy_pairs
        + [(pos, first_positions[line]) for pos, line in lines_by_position.items()],
    )
    duplicates_df = find_duplicate_lines(
        make_documents_df(strained_spark, texts), rules
    )
    assert_same_rows(
        duplicates_df.collect(),
        [(*pos, *root) for pos, root in roots.items() if pos != root],
    )
    assert len(fuzzy_pairs) > 50


@pytest.mark.parametrize("percent", [80, 60, 40])
def test_clusters_match_brute_force(spark, percent):
    rng, lines = Random(percent), []
    vocabulary = make_random_words(rng, 60) + ["the", "of"] * 10
    for length in range(1, 41):
        base = rng.choices(vocabulary, k=length)
        max_edits = length * (100 - percent) // 100
        lines += [
            base,
            *(
                apply_random_edits(rng, base, max_edits + extra, vocabulary)
                for extra in range(4)
            ),
        ]
    lines = {(doc_id, 0): line for doc_id, line in enumerate(filter(None, lines))}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(lines.items(), 2)
        if 100 * word_edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    roots = find_component_roots(lines, edges)
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, map(" ".join, lines.values())), LineRules(percent)
    )
    assert_same_rows(
        duplicates_df.collect(),
        [(*pos, *root) for pos, root in roots.items() if pos != root],
    )


def test_evenly_spaced_edits_match_only_within_threshold(spark):
    rng = Random(9)
    lines = [make_random_words(rng, length) for length in range(5, 105)]

    def replace_every_fifth_word(words, replacement):
        return [replacement if i % 5 == 4 else word for i, word in enumerate(words)]

    within_threshold = [replace_every_fifth_word(words, "1") for words in lines]
    over_threshold = [
        ["2", *replace_every_fifth_word(words, "2")[1:]] for words in lines
    ]
    texts = list(map(" ".join, lines + over_threshold + within_threshold))
    assert deduplicate_lines(spark, texts) == texts[:200] + [""] * 100


def test_keeps_only_first_line_of_large_cluster(spark):
    rng = Random(10)
    words = make_random_words(rng, 20)
    texts = list(
        map(
            " ".join,
            [words, *(replace_random_words(rng, words, 4) for _ in range(600))],
        )
    )
    assert deduplicate_lines(spark, texts) == [texts[0]] + [""] * 600


def test_preserves_non_duplicate_lines_and_layout(spark):
    notice = "Posted by the editorial office on {} March {}, all rights reserved by their owners"
    texts = [
        f"Title\n\n---\n{notice.format(3, 2021)}\nBody one.\n",
        f"TITLE!\r\n\n---\nBody two.\n  {notice.format(17, 2024)}\nbody, two",
        "Body one",
        None,
        "",
    ]
    assert deduplicate_lines(spark, texts) == [
        texts[0],
        "\n---\nBody two.",
        "",
        None,
        "",
    ]


def test_removes_single_edit_variants_and_keeps_unrelated_lines(spark):
    rng = Random(7)
    lines = [make_random_words(rng, rng.randrange(12, 60)) for _ in range(500)]
    substituted = [replace_random_words(rng, words, 1) for words in lines[:250]]
    extended = [[*words, "additional"] for words in lines[250:]]
    texts = deduplicate_lines(
        spark, list(map(" ".join, lines + substituted + extended))
    )
    assert all(texts[:500]) and texts[500:] == [""] * 500


def test_distinguishes_lines_by_non_bmp_letters(spark):
    assert deduplicate_lines(spark, ["a 𠀀", "a 𠀁", "a😀𠀀"]) == ["a 𠀀", "a 𠀁", ""]


def test_compares_long_lines_without_truncation(spark):
    rng = Random(6)
    words = make_random_words(rng, 9000)
    same_prefix = words[:4500] + make_random_words(rng, 4500)
    texts = [
        " ".join(line)
        for line in (words, replace_random_words(rng, words, 9), same_prefix)
    ]
    texts.append("repetitions " * 20_000)
    assert deduplicate_lines(spark, texts) == [texts[0], "", *texts[2:]]


def test_multi_pass_tiled_search_finds_all_pairs_with_shared_prefix(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TURN_WORDS", 1000)
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 20)
    rng = Random(11)
    prefix = make_random_words(rng, 12)
    lines = [prefix + make_random_words(rng, 8) for _ in range(40)]
    substituted = [
        ["1" if i in (12, 14, 17, 19) else word for i, word in enumerate(words)]
        for words in lines[:1]
    ]
    texts = list(
        map(" ".join, lines + substituted + [["2", *words] for words in lines])
    )
    assert deduplicate_lines(spark, texts) == texts[:40] + [""] * 41


def test_find_duplicate_lines_scans_input_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = make_documents_df(spark, ["a b c d e", "a b c d f"]).withColumn(
        "text", count_reads("text")
    )
    assert find_duplicate_lines(docs_df).collect() == [(1, 0, 0, 0)]
    assert read_count.value == 2


def test_word_frequencies_include_every_document(spark):
    lines_df = line_dedup._encode_lines(
        make_documents_df(spark, ["common"] * 63 + ["rare"])
    )
    assert sorted(filter(None, line_dedup._compute_log_frequencies(lines_df))) == [
        2,
        12,
    ]


def spy_on_input_row_counts(func_name, monkeypatch):
    counts = []
    original_func = getattr(line_dedup, func_name)

    def spy(df, *args):
        counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(line_dedup, func_name, spy)
    return counts


def test_skips_comparing_long_lines_with_shared_phrase_at_distant_offsets(
    spark, monkeypatch
):
    rng = Random(12)
    comparison_counts = spy_on_input_row_counts("_similar", monkeypatch)
    passage = make_random_words(rng, 30)
    texts = [
        " ".join(
            make_random_words(rng, offset)
            + passage
            + make_random_words(rng, 3000 - offset)
        )
        for offset in range(0, 3001, 500)
    ]
    assert deduplicate_lines(spark, texts) == texts
    assert comparison_counts == [0]


def test_single_edit_variants_produce_few_candidate_postings(spark, monkeypatch):
    rng = Random(13)
    posting_counts = spy_on_input_row_counts("_candidates", monkeypatch)
    words = make_random_words(rng, 500)
    texts = [" ".join(words), " ".join(replace_random_words(rng, words, 1))]
    assert deduplicate_lines(
        create_session(spark, {BUCKET_ROWS_SETTING: "1000"}), texts
    ) == [texts[0], ""]
    assert 0 < sum(posting_counts) < 300


def test_avoids_pairwise_comparison_of_dissimilar_repetitive_lines(spark, monkeypatch):
    rng = Random(14)
    comparison_counts = spy_on_input_row_counts("_similar", monkeypatch)
    # Synthetic lines built from runs of repeated words; two thirds of each line is shared by all.
    run_words = [
        ["the", "of", "and", "to", *make_random_words(rng, 2)] for _ in range(150)
    ]
    lines = [[word for word in words for _ in range(15)] for words in run_words]
    texts = list(
        map(
            " ".join,
            lines + [replace_random_words(rng, words, 5) for words in lines[:10]],
        )
    )
    assert deduplicate_lines(spark, texts) == texts[:150] + [""] * 10
    assert sum(comparison_counts) < len(texts)


@pytest.mark.parametrize("percent", [80, 60])
def test_clusters_match_brute_force_with_large_candidate_groups(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(line_dedup, "_FEW_LINES", 1)
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 20)
    rng, lines = Random(percent), []
    vocabulary = make_random_words(rng, 12) + ["the"] * 6
    passage = rng.choices(vocabulary, k=14)
    for length in range(1, 31):
        base = (passage + rng.choices(vocabulary, k=length // 2))[-length:]
        max_edits = length * (100 - percent) // 100
        lines += [
            base,
            *(
                apply_random_edits(rng, base, max_edits + extra, vocabulary)
                for extra in range(5)
            ),
        ]
    lines = {(doc_id, 0): line for doc_id, line in enumerate(filter(None, lines))}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(lines.items(), 2)
        if 100 * word_edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    roots = find_component_roots(lines, edges)
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, map(" ".join, lines.values())), LineRules(percent)
    )
    assert_same_rows(
        duplicates_df.collect(),
        [(*pos, *root) for pos, root in roots.items() if pos != root],
    )
    assert len(set(roots.values())) > 20


def test_limits_search_passes_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TURN_WORDS", 100)
    rng = Random(15)
    rows_per_pass = spy_on_input_row_counts("_shared_postings", monkeypatch)
    lines = [make_random_words(rng, 10) for _ in range(150)]
    texts = list(
        map(
            " ".join,
            lines * 2 + [replace_random_words(rng, words, 2) for words in lines[:20]],
        )
    )
    assert deduplicate_lines(spark, texts) == texts[:150] + [""] * 170
    assert rows_per_pass == [170] * 4
