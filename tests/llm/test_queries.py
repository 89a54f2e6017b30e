"""Tests for the built-in queries and the corpus pipeline on sample and empty corpora."""

import hashlib
import html
import os
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, table
from tests.support import (
    assert_same_rows,
    data_dir,
    append_parquet_file,
    rows,
    run_duckdb_query,
    collect_tuples,
)
from wardlight.llm import queries
from wardlight.llm.corpus import SCHEMAS, load
from wardlight.llm.main_text import train_weights, extract_page_text
from wardlight.llm.steps import stored

SAMPLE_DIR = data_dir("sf0.01")
QUERIES = {
    "pipeline": corpus_pipeline.run,
    "near_duplicates": queries.near_duplicates,
    "archived_pages": queries.archived_pages,
    "source_mix": queries.source_mix,
    "document_languages": queries.document_languages,
    "token_round_trip": queries.token_round_trip,
    "quality_rules": queries.quality_rules,
    "page_texts": queries.page_texts,
    "quality_scores": queries.quality_scores,
}


def sample(table_name, column):
    return {
        next(iter(row.values())): row[column]
        for row in run_duckdb_query(f"FROM {table_name}", SAMPLE_DIR)
    }


def article(page):
    article_html = page[page.index("<article>") : page.index("</article>")]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", article_html)
    )
    return "\n\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def result(spark):
    with ThreadPoolExecutor(6) as pool:
        query_results = pool.map(
            lambda query: rows(query(spark, SAMPLE_DIR)), QUERIES.values()
        )
        return dict(zip(QUERIES, query_results))


def test_near_duplicates_match_reference_sql(result):
    assert_same_rows(
        result["near_duplicates"],
        run_duckdb_query(queries.NEAR_DUPLICATES_SQL, SAMPLE_DIR),
    )


def test_quality_rules_match_reference_sql(result):
    assert_same_rows(
        result["quality_rules"], run_duckdb_query(queries.QUALITY_RULES_SQL, SAMPLE_DIR)
    )


def test_archive_round_trip_returns_all_pages(result):
    actual = sorted(
        (row["page_id"], row["payload_bytes"]) for row in result["archived_pages"]
    )
    pages = sample("pages", "html")
    assert actual == sorted(
        (page_id, len(page.encode())) for page_id, page in pages.items()
    )


def test_source_mix_keeps_all_documents_from_equal_sized_sources(result):
    positions = {row["doc_id"]: row["position"] for row in result["source_mix"]}
    assert positions.keys() == sample("documents", "text").keys()
    assert len(set(positions.values()) - {None}) == len(positions)


def test_language_detection_accuracy_on_held_out_set(result):
    labels = sample("documents", "lang")
    held_out = [row for row in result["document_languages"] if row["held_out"]]
    assert len(held_out) > 200
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )


def test_quality_classifier_per_class_recall_on_held_out_set(result):
    labels = sample("labels", "quality")
    held_out = [row for row in result["quality_scores"] if row["held_out"]]
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in held_out if labels.get(row["doc_id"]) == label
        ]
        assert len(predictions) > 8 and predictions.count(label) >= 0.9 * len(
            predictions
        )


def test_tokens_match_reference_tokenizer(result):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in sample("documents", "text").items():
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(tuple(row.values()) for row in result["token_round_trip"]) == sorted(
        expected
    )


def test_extracts_article_text_with_or_without_article_tag(spark, result):
    pages = sample("pages", "html")
    actual = {row["page_id"]: row["text"] for row in result["page_texts"]}
    assert actual == {page_id: article(page) for page_id, page in pages.items()}
    weights = train_weights(load(spark, SAMPLE_DIR, "pages"))
    for page in pages.values():
        assert extract_page_text(page.replace("article>", "div>"), weights) == article(
            page
        )


def test_pipeline_keeps_one_high_quality_document_per_duplicate_cluster(result):
    output_ids = [row["doc_id"] for row in result["pipeline"]]
    high_quality_ids = {
        row["doc_id"] for row in result["quality_scores"] if row["predicted"]
    }
    component_by_doc = {
        row["doc_id"]: row["component_id"] for row in result["near_duplicates"]
    }
    assert set(output_ids) <= high_quality_ids and len(
        {component_by_doc[doc_id] for doc_id in output_ids}
    ) == len(output_ids)
    assert len(output_ids) > 0.95 * len(
        {component_by_doc[doc_id] for doc_id in high_quality_ids}
    )
    assert all(row["round_trip"] and row["n_tokens"] for row in result["pipeline"])


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    clean_text = sample("documents", "text")[0]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text, "en", "a"),
        (50, clean_text, "en", "a"),
        (None, clean_text),
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "position", "token_ids"], F.lit("clash")
    )
    edge_case_df = stored(
        table(spark, "documents", records).withColumns(conflicting_columns),
        f"{tmp_path}/odd",
    )

    def run_stage(stage):
        output_df = stage(spark, edge_case_df, SAMPLE_DIR)
        return output_df.columns, [
            doc_id for (doc_id,) in collect_tuples(output_df, "doc_id")
        ]

    with ThreadPoolExecutor(5) as pool:
        columns, ids_by_stage = zip(
            *pool.map(run_stage, dict(corpus_pipeline.STAGES).values())
        )
    language_ids, quality_ids, deduplicated_ids, mixed_ids, encoded_ids = ids_by_stage
    assert list(columns[:-1]) == [corpus_pipeline.COLUMNS] * 4
    assert (
        not {0, 1, 2, 3} & set(language_ids)
        and language_ids.count(50) == quality_ids.count(50) == 2
    )
    assert deduplicated_ids == [None, *range(len(EDGE_CASE_TEXTS)), 50]
    assert mixed_ids.count(50) == 2 and len(encoded_ids) == len(records)


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        append_parquet_file(tmp_path / f"{name}.parquet", schema, [])
    with ThreadPoolExecutor(6) as pool:
        counts = pool.map(
            lambda query: len(rows(query(spark, str(tmp_path)))), QUERIES.values()
        )
        assert list(counts) == [0] * len(QUERIES)
