"""Test text statistics and the removal of boilerplate lines shared by many documents of a host."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_words, table
from tests.support import collect_tuples
from wardlight.llm.line_rules import (
    find_frequent_lines,
    add_text_statistics,
    remove_frequent_lines,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    half_repeated = make_random_words(1, 15) * 2 + make_random_words(2, 30)
    word_lists = [
        make_random_words(3, 49),
        make_random_words(3, 50),
        half_repeated,
        half_repeated[:-1],
    ]
    texts = ["a a a a", "a b", "c a b", "c", "x\n \nx\n \nx \n<#>|"]
    texts += [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts).withColumn("n_words", F.lit("clash")).coalesce(1)
    actual = collect_tuples(add_text_statistics(docs_df), "doc_id", *STATISTICS)
    assert actual == [
        (doc_id, *counted(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[5:9]] == [True, False, False, True]


def test_removes_only_lines_above_per_host_document_frequency(spark):
    bodies = [" ".join(make_random_words(seed, 20)) for seed in range(10)]
    records = [
        (0, f"Copyright 2023!\n{bodies[0]}\n---", None, "a"),
        (1, f"{bodies[1]}\n copyright  1999\n---\nCOPYRIGHT 7", None, "a"),
        (2, "copyright 1\n---\nlittle else", None, "a"),
        (None, "copyright 1", None, "a"),
        (4, f"copyright 1\n{bodies[4]}", None, "b"),
        *[(5, f"twice\ntwice\ntwice\n{bodies[5]}", None, None)] * 3,
        (6, f"twice\n{bodies[6]}", None, None),
        (7, None, None, "a"),
    ]
    docs_df = table(spark, "documents", records).withColumns(
        {"line": F.lit(1), "depleted": F.lit(1)}
    )
    cleaned_df = remove_frequent_lines(
        docs_df, find_frequent_lines(docs_df, max_documents=2)
    )
    assert collect_tuples(
        cleaned_df, "doc_id", "clean_text", "n_removed_lines", "depleted"
    ) == [
        (None, "", 1, True),
        (0, f"{bodies[0]}\n---", 1, False),
        (1, f"{bodies[1]}\n---", 2, False),
        (2, "---\nlittle else", 1, True),
        *((doc_id, text or "", 0, False) for doc_id, text, *_ in records[4:]),
    ]
    length_diff = F.length(F.coalesce("text", F.lit(""))) - F.length("clean_text")
    assert cleaned_df.filter(length_diff != F.col("removed_chars")).isEmpty()


def test_frequency_threshold_scales_with_host_size(spark):
    records = [
        {
            "doc_id": 100 * size + n,
            "source": str(size),
            "text": "menu" if n < 4 else None,
        }
        for size in (79, 80)
        for n in range(size)
    ]
    docs_df = table(spark, "documents", records)
    depleted_df = remove_frequent_lines(docs_df, find_frequent_lines(docs_df)).filter(
        "depleted"
    )
    assert collect_tuples(depleted_df, "source") == [("79",)] * 4
