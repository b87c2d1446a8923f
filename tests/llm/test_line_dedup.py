"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, get_executed_plan, collect_rows
from wikiframes.llm.line_dedup import remove_similar_lines
from wikiframes.operators.relational import summarize
from wikiframes.sources.workspace import WorkTable


def brute_force_line_dedup(rows, threshold):
    seen = []
    result = []
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            words = set(split_words(line.lower()))
            if not words or not any(
                len(words & other) >= min_jaccard * len(words | other) for other in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        counts = {
            "n_lines": sum(bool(split_words(line)) for line in lines),
            "n_removed": len(lines) - len(retained_lines),
        }
        result.append({"doc_id": doc_id, "text": "\n".join(retained_lines), **counts})
    return result


def generate_edited_lines(num_lines):
    rng = random.Random(1)
    base_lines = [
        generate_text(seed, rng.choice([1, 3, 9, 10, 20, 45, 200]), 400).split()
        for seed in range(25)
    ]
    for _ in range(num_lines):
        words = list(rng.choice(base_lines))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng.random(), rng.randint(0, 1), 400
            ).split()
        yield rng.choice([" ", "\t ", " "]).join(
            rng.choice([word, word.upper()]) for word in words
        )


@pytest.mark.parametrize(("threshold", "bits"), [(0.9, 18), (0.75, 10), (0.5, 1)])
def test_candidate_filters_have_no_false_negatives(spark, threshold, bits):
    lines = list(generate_edited_lines(600))
    rows = [(97 * i % 151, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(150)]
    assert_rows(
        remove_similar_lines(create_documents_df(spark, rows), threshold, bits),
        brute_force_line_dedup(rows, threshold),
    )


def test_near_duplicates_do_not_join_on_every_shared_word(spark, work_rows):
    rng = random.Random(2)
    lines = [
        " ".join(f"w{word_id}" for word_id in rng.sample(range(1000), 80))
        for _ in range(100)
    ]
    rows = list(enumerate(lines + [f"{line} the" for line in lines]))
    assert_rows(
        remove_similar_lines(create_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 0.75),
    )
    join_row_counts = [
        count
        for operator, counts in work_rows.items()
        if operator.endswith("Join")
        for count in counts
    ]
    assert len(rows) <= max(join_row_counts) <= 4 * len(rows)


def test_duplicate_lines_are_tokenized_once(spark, work_rows):
    line = generate_text(7, 50)
    rows = [(doc_id, f"{line}\n{line.upper()}") for doc_id in range(100)]
    assert_rows(
        remove_similar_lines(create_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 0.75),
    )
    assert max(work_rows["Generate"]) == 2 * len(rows)


@pytest.mark.parametrize("threshold", [1, 0.75, 0.3])
def test_threshold_boundary_is_exact_across_line_lengths(spark, threshold):
    lines = []
    for size in range(1, 135):
        max_match_size = int(size / Fraction(str(threshold)))
        for case, sizes in enumerate(
            [(size, max_match_size), (max_match_size, size), (size, max_match_size + 1)]
        ):
            # The shorter line is a suffix of the longer one, whose extra words are rarer and so fill its prefix.
            lines += [
                " ".join(f"w{size}.{case}.{i}" for i in range(count, 0, -1))
                for count in sizes
            ]
    rows = [
        (start, "\n".join(lines[start : start + 101]))
        for start in range(0, len(lines), 101)
    ]
    assert_rows(
        remove_similar_lines(create_documents_df(spark, rows), threshold, 22),
        brute_force_line_dedup(rows, threshold),
    )


def test_large_cluster_extra_whitespace_and_hash_collisions(spark):
    hashes_df = spark.range(400_000).selectExpr(
        "concat('w', id) AS word", "(xxhash64(word) >>> 8) & 4294967295 AS code"
    )
    collisions = (
        summarize(hashes_df, ["code"], one="min(word)", other="max(word)")
        .where("one != other")
        .collect()
    )
    assert collisions
    lines = [f"{generate_text(6, 60)} copy{i}" for i in range(150)]
    lines += ["a b c d e f g h i j k l"] * 20 + [
        " p  q ",
        "q p",
        " p  q r ",
        "p\tq\x0br\x0cs\r",
    ]
    for _, word_a, word_b in collisions:
        lines += [
            word_a,
            word_b,
            f"{word_a} {word_b} a",
            f"{word_a} {word_b} a b",
            f"{word_a} c d",
            f"{word_b} c d",
            f"{word_b} c d e",
        ]
    rows = list(enumerate(lines))
    assert_rows(
        remove_similar_lines(create_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 0.75),
    )


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans, original_save = [], WorkTable.save
    monkeypatch.setattr(
        WorkTable,
        "save",
        lambda table, df: plans.append(get_executed_plan(df))
        or original_save(table, df),
    )
    nine_words = "a b c d e f g h i"
    extra_rows = [
        (8, f"{nine_words}\n\n{nine_words} j\n \n{nine_words} j k\nlast"),
        (9, generate_text(5, 60_000) + " more"),
        (10, generate_text(1, 30)),
    ]
    extra_columns = ["document", "kept", "lines", "original", "row", "a.b", "_key_hash"]
    deduped_df = remove_similar_lines(
        create_documents_df(
            spark, edge_case_documents() + extra_rows, [*extra_columns, "n_removed"]
        )
    )

    expected = [(doc_id, text, 0) for doc_id, text in edge_case_documents()]
    expected += [(8, f"{nine_words}\n\n \nlast", 2), (9, "", 1), (10, "", 1)]
    rows = collect_rows(deduped_df)
    assert sorted(
        repr((row["doc_id"], row["text"], row["n_removed"])) for row in rows
    ) == sorted(map(repr, expected))
    assert {row[name] for row in rows for name in extra_columns} == {"extra"}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join(plans) + get_executed_plan(deduped_df),
    )
    assert not re.search(
        r"Project \[[^\n]* AS classes", "".join(plans)
    ), "the frequency table is copied into rows"


def test_empty_input_and_invalid_threshold(spark):
    assert (
        collect_rows(
            remove_similar_lines(create_documents_df(spark, []), frequency_bits=3)
        )
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(create_documents_df(spark, []), 0)
