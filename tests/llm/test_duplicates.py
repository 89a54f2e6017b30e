"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_words, table
from tests.support import make_df, collect_tuples
from wardlight.llm.components import ConnectedComponents
from wardlight.llm.duplicates import drop_near_duplicates, find_near_duplicates
from wardlight.llm.minhash import MinHash
from wardlight.llm.steps import CheckpointStore


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicates(texts):
    shingle_sets = [
        shingles(" ".join(text) if isinstance(text, list) else text) for text in texts
    ]
    groups = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_edge_case_texts():
    """Build a transitive chain, near-threshold pairs, edited copies and texts sharing a passage."""
    rng = random.Random(1)
    chain = make_random_words("chain", 400)
    base = make_random_words("base", 120)
    passage = make_random_words("passage", 64)
    texts = [chain[start : start + 100] for start in range(0, 300, 10)]
    for n_shared in (29, 30, 31):
        texts += [
            make_random_words(n_shared, 44),
            make_random_words(n_shared, 44)[: n_shared + 4],
        ]
    for variant_id in range(80):
        edit_positions = rng.sample(range(120), rng.randint(1, 5))
        texts.append(
            [
                f"edit{variant_id}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [
        passage + make_random_words(("tail", n), rng.randint(6, 40)) for n in range(80)
    ]
    texts += ["A b C", "a  B\tc", "a b c d", "É", "é", texts[0], texts[0]]
    rng.shuffle(texts)
    return texts


class SingleBucketMinHash:
    """MinHash stub that puts all documents in one LSH bucket, whose hub matches almost none."""

    add_sets = MinHash().add_sets

    def add_sketches(self, df):
        return MinHash().add_sketches(df).withColumn("buckets", F.array(F.lit(0)))


def test_duplicate_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts(), *EDGE_CASE_TEXTS]
    result_df = find_near_duplicates(documents(spark, texts).repartition(3))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_tuples(result_df) == brute_force_duplicates(texts)


def test_finds_duplicate_pairs_that_do_not_match_bucket_hub(spark):
    texts = ["a hub unlike everything", *make_edge_case_texts()]
    result_df = find_near_duplicates(
        documents(spark, texts), minhash=SingleBucketMinHash()
    )
    assert collect_tuples(result_df) == brute_force_duplicates(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(make_random_words(1))
    records = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs_df = table(spark, "documents", records).withColumns(
        {"kept": F.lit(1), "id": F.lit("own")}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id", "kept", "id") == [
        (doc_id, 1, "own") for doc_id in (None, 3, 4, 7)
    ]


@pytest.mark.parametrize("n_words", [8, 44, 2004])
def test_signature_match_rate_estimates_jaccard_similarity(n_words):
    minhash = MinHash()
    prefix_length = (n_words - 4) * 3 // 4 + 4
    texts = [
        " ".join(make_random_words(seed, n_words)[:n])
        for seed in range(100)
        for n in (n_words, prefix_length)
    ]
    signatures = minhash.signatures(*minhash.shingles(pa.array(texts)), len(texts))
    matches = signatures[::2] == signatures[1::2]
    assert signatures.all()
    assert np.mean(matches) == pytest.approx(0.75, abs=0.02)
    assert matches.reshape(100, minhash.bands, -1).all(axis=2).any(axis=1).all()


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(2).sample(range(5, 205), 200)
    with CheckpointStore(spark, "test") as checkpoints:
        components = ConnectedComponents(checkpoints)
        components.merge(
            make_df(spark, "a bigint, b bigint", list(zip(path, path[1:])))
        )
        actual = collect_tuples(components.label(spark.range(205), "id", "component"))
    assert actual == [(node, min(node, 5)) for node in range(205)]
