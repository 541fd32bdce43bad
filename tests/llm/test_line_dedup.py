"""Test line deduplication against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from functools import reduce
from operator import xor
from random import Random

import pyarrow.parquet as pq
import pytest

from freightflow.llm import line_dedup, set_similarity
from freightflow.llm.corpus import keep
from freightflow.llm.line_dedup import dedup_lines, deduplicated_lines
from freightflow.session import setting
from tests.helpers import SimulatedCrash, rows
from tests.llm.corpora import (
    ASCII_WORD,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    words,
)

FEW_BITS = 10


def reference_line_dedup(texts, threshold=Fraction(4, 5)):
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := frozenset(ASCII_WORD.findall(line.lower())):
                if any(
                    len(tokens & other) >= threshold * len(tokens | other)
                    for other in seen
                ):
                    removed.append(line_no)
                seen.add(tokens)
        results.append(
            (
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                removed,
            )
        )
    return results


def run_line_dedup(spark, texts, **options):
    result = dedup_lines(documents(spark, texts), rarity_bits=FEW_BITS, **options)
    return [row[1:] for row in rows(result, "doc_id", "text", "removed_lines")]


def generate_near_duplicate_lines(seed, n_lines):
    """Generate shuffled lines from a small vocabulary, most within a few edits of another line."""
    rng, vocabulary = Random(seed), words(seed, 150)
    lines = [
        rng.sample(vocabulary, rng.choice([1, 4, 5, 9, 10, 25, 90])) for _ in range(25)
    ]
    while len(lines) < n_lines:
        line = rng.choice(lines)
        line = rng.sample(line, max(1, len(line) - rng.randint(0, 1 + len(line) // 6)))
        lines.append(line + rng.sample(vocabulary, rng.randint(0, 1 + len(line) // 6)))
    rng.shuffle(lines)
    return [" ".join(line) for line in lines]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_candidate_filters_have_no_false_negatives(spark, as_if_large, threshold):
    lines = generate_near_duplicate_lines(threshold, 600)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    expected = reference_line_dedup(texts, Fraction(threshold))
    assert 100 < sum(len(removed) for _, removed in expected) < 550
    assert run_line_dedup(spark, texts, min_similarity=float(threshold)) == expected


def test_deduplicated_lines_match_brute_force(spark, small_dir, sample):
    expected = reference_line_dedup([text for _, text, _ in sample])
    assert [row[1:] for row in rows(deduplicated_lines(spark, small_dir))] == [
        (len(removed), ",".join(map(str, removed)), text) for text, removed in expected
    ]


def test_threshold_boundaries_chained_matches_and_blank_lines(spark):
    texts = [
        "a b c d\n\nD\tc b a e\n \na b c d e f\n",
        "a b c\np q r s t u v\np q r s t u v w x",
        "a b c",
    ]
    assert run_line_dedup(spark, texts) == [
        ("a b c d\n\n \n", [2, 4]),
        (texts[1], []),
        ("", [0]),
    ]


def test_prefix_index_pairs_only_compatible_size_classes(spark):
    sets = spark.range(1, 201).selectExpr(
        "id AS set_id", "transform(sequence(1L, id), n -> n << 20) AS tokens"
    )
    uniform_rarity = spark.range(1).selectExpr("array(0L) AS levels")
    prefix_index = set_similarity._build_prefix_index(
        sets, set_similarity.JaccardThreshold(Fraction(4, 5)), uniform_rarity, 0
    )
    first_tokens = rows(prefix_index.where("position = 0"), "size", "token")
    size_pairs = {
        (small, large)
        for small, token in first_tokens
        for large, other in first_tokens
        if token == other and small < large
    }
    assert size_pairs >= {
        (small, large)
        for large in range(201)
        for small in range(large)
        if 5 * small >= 4 * large
    }
    assert not size_pairs & {(10, 40), (40, 120), (60, 200)}


def test_parity_bits_cover_all_tokens_with_compact_plan(spark, capsys):
    sets = spark.range(300).selectExpr("id", "sequence(-5L, id) AS tokens")
    bitmaps = sets.select(
        "id",
        *(set_similarity._parity_bits(half).alias(f"half_{half}") for half in (0, 1)),
    )
    for max_token, low, high in rows(bitmaps):
        assert low % 2**64 + (high % 2**64 << 64) == reduce(
            xor, (1 << token % 128 for token in range(-5, max_token + 1))
        )
    bitmaps.explain()
    assert capsys.readouterr().out.count("tokens#") < 10


def test_parity_bitmap_covers_all_tokens_for_any_set_size(spark):
    sets = spark.range(1, 300).selectExpr(
        "transform(sequence(1L, id), n -> xxhash64(id, n)) AS tokens"
    )
    for tokens, low, high in sets.select(
        "tokens", *set_similarity._build_parity_bitmap()
    ).collect():
        upper, lower = divmod(
            reduce(xor, (1 << token % 128 for token in tokens)), 2**64
        )
        assert (low % 2**64, high % 2**64) == (
            lower ^ upper,
            upper if len(tokens) > set_similarity.SMALL_SET else 0,
        )


def test_hashes_all_words_and_uses_transform_only_for_long_lines(spark, capsys):
    lines = [
        " " + " ".join(f"w{word}" for word in range(size)) + " " * (size % 2)
        for size in range(1, 300)
    ]
    sets = line_dedup._build_token_sets(documents(spark, ["\n".join(lines)]))
    hashes = [
        value
        for _, value in rows(
            spark.range(300).selectExpr("id", "xxhash64('w' || id) AS value")
        )
    ]
    assert {row.place.line_no: row.tokens for row in sets.collect()} == {
        i: hashes[: i + 1] for i in range(299)
    }
    sets.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"transform\(if \(\(size\(words#\d+, \w+\) > 128\)\) slice\(words#\d+, 129,",
        plan,
    )
    assert plan.count("transform(") == 1 and plan.count("split(line") == 1


@pytest.mark.parametrize("threshold", ["4/5", "1/3", "7/10", "999999/1000000", "1"])
def test_bitmap_filter_is_exact_at_threshold(spark, threshold):
    def index_entry_sql(size, bits):
        return f"named_struct('size', {size}, 'position', 0, 'low_bits', {bits}, 'high_bits', 0L)"

    cases = [
        (shared, differing)
        for shared in (*range(1, 260), 999_998, 999_999)
        for differing in range(63)
    ]
    pairs = spark.createDataFrame(cases, "shared int, differing int").selectExpr(
        "*",
        f"{index_entry_sql('shared', '0L')} AS own",
        f"{index_entry_sql('shared + differing', '(1L << differing) - 1')} AS other",
    )
    candidates = pairs.where(
        set_similarity.JaccardThreshold(Fraction(threshold)).may_match()
    )
    expected = {
        case for case in cases if Fraction(case[0], sum(case)) >= Fraction(threshold)
    }
    assert set(rows(candidates, "shared", "differing")) == expected


def test_large_vocabulary_is_dictionary_encoded(spark, monkeypatch):
    encodings = set()

    def capture_encodings_and_abort(*args, **kwargs):
        (path,) = keep(*args, **kwargs).frame.inputFiles()
        encodings.update(pq.read_metadata(path).row_group(0).column(1).encodings)
        raise SimulatedCrash

    monkeypatch.setattr(set_similarity, "keep", capture_encodings_and_abort)
    sets = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS place", "sequence(id, id + 7) AS tokens"
    )
    with pytest.raises(SimulatedCrash):
        set_similarity.find_near_duplicate_sets(
            sets, set_similarity.JaccardThreshold(Fraction(4, 5))
        )
    assert "PLAIN_DICTIONARY" in encodings and "PLAIN" not in encodings


def test_large_duplicate_cluster_does_not_materialize_all_pairs(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(
        set_similarity,
        "keep",
        lambda *args, **kwargs: tables.append(keep(*args, **kwargs)) or tables[-1],
    )
    texts = [f"{generate_text('family', 40)} variant{i}" for i in range(2000)]
    assert run_line_dedup(spark, texts) == [(texts[0], []), *[("", [0])] * 1999]
    assert max(table.n_rows for table in tables) < 40 * len(texts)


@pytest.mark.parametrize(
    "limit", [None, ("TOKENS_PER_TASK", 300), ("MAX_TOKEN_COPIES", 0)]
)
def test_cluster_is_joined_iteratively_only_if_too_large_for_one_join(
    spark, monkeypatch, limit
):
    join_calls = []
    original_join = set_similarity.join_many_to_many
    monkeypatch.setattr(
        set_similarity,
        "join_many_to_many",
        lambda *args, **kwargs: join_calls.append(1) or original_join(*args, **kwargs),
    )
    if limit:
        monkeypatch.setattr(set_similarity, *limit)
    texts = [
        f"a b c d e f g h i j k l variant{i}" for i in range(60)
    ] + generate_near_duplicate_lines("rounds", 60)
    assert run_line_dedup(spark, texts) == reference_line_dedup(texts)
    assert bool(join_calls) == bool(limit)


def test_sets_match_across_bitmap_widths(spark):
    size_pairs = [(52, 65), (51, 65), (64, 65), (80, 64), (81, 64), (65, 81)]
    texts = [
        " ".join(f"w{i}_{word}" for word in range(size))
        for i, pair in enumerate(size_pairs)
        for size in pair
    ]
    expected = reference_line_dedup(texts)
    assert sum(len(removed) for _, removed in expected) == 4
    assert run_line_dedup(spark, texts) == expected


def test_tokens_are_exploded_and_counted_in_one_codegen_stage(spark, capsys):
    rarity = set_similarity._build_rarity_table(
        spark.range(3).selectExpr("array(id, 4L) AS tokens"), 2
    )
    assert [level >> 56 for level in rarity.collect()[0].levels] == [6, 3, 3, 0]
    rarity.explain()
    plan = capsys.readouterr().out
    stage_id = re.search(r"\*\((\d+)\) Generate explode", plan)[1]
    assert f"*({stage_id}) HashAggregate" in plan


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rarity_table_is_not_copied_per_row_and_prefix_shuffle_is_reused(
    spark, monkeypatch, capsys, broadcast_limit
):
    def explain_screening_and_abort(df, *args, **kwargs):
        if "low_bits" in df.columns:
            df.collect()
            df.explain()
            raise SimulatedCrash
        return keep(df, *args, **kwargs)

    monkeypatch.setattr(set_similarity, "keep", explain_screening_and_abort)
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ), pytest.raises(SimulatedCrash):
        run_line_dedup(spark, [generate_text(1), generate_text(1), generate_text(2)])
    plan = capsys.readouterr().out
    assert "AS levels" not in plan and re.search(
        r"ReusedExchange .*hashpartitioning\(key", plan
    )


def test_handles_edge_case_documents(spark):
    result = dedup_lines(documents(spark, EDGE_CASE_DOCUMENTS), rarity_bits=FEW_BITS)
    assert rows(result.where("size(removed_lines) > 0"), "doc_id", "text") == [
        (None, "")
    ]
    unchanged = documents(
        spark,
        [
            record
            for record in EDGE_CASE_DOCUMENTS
            if record != (None, generate_text("twice"))
        ],
    )
    assert rows(result.where("size(removed_lines) = 0").drop("removed_lines")) == rows(
        unchanged
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), min_similarity=0)
