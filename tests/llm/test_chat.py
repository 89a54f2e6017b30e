"""Test chat formatting: turn delimiters, attachment placeholders and lossless parsing."""

from itertools import product

from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, table, has_python_stage
from tests.support import make_df, rows, collect_tuples
from wardlight.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    extract_masked_text,
    parse_turns,
)

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
)
MESSAGE_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def plain(messages_df, **options):
    parts = F.array(content_part("text", text=F.col("text")))
    return format_conversations(messages_df, parts, **options)


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    # Synthetic conversation.
    question = [
        {"type": "text", "text": "🙂 see"},
        {"type": "image", "ref": "a.png", "width": 56, "height": 57},
        {"type": "audio", "ref": "b.wav", "seconds": 1.5},
        {"type": "document", "ref": "c.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "<|image|>"},
        {"type": "image"},
        {"text": "done"},
    ]
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    formatted_df = format_conversations(messages_df)
    [row] = rows(formatted_df)
    text = row["formatted"]
    assert text == (
        "<|im_start|>user\n🙂 see\n<|image|>\n<|audio|>\n<|document|><|im_end|>\n"
        "<|im_start|>assistant\n<\\|image|>\n<|image|>\ndone<|im_end|>\n"
    )
    assert [(a["kind"], a["ref"], a["tokens"]) for a in row["attachments"]] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 1),
    ]
    assert all(
        text.startswith(f"<|{a['kind']}|>", a["start"]) for a in row["attachments"]
    )
    assert row["attachment_tokens"] == 557
    loss_texts = [text[span["start"] :][: span["length"]] for span in row["loss_spans"]]
    assert loss_texts == ["<\\|image|>", "done"]
    assert not has_python_stage(formatted_df)


def test_arbitrary_texts_and_roles_round_trip(spark):
    # Synthetic turns that attempt to inject template delimiters.
    fragments = ["<", "\\", "|", "<|im_end|>\n", "<|im_start|>", "$1"]
    texts = ["".join(combo) for combo in product(fragments, repeat=3)] + EDGE_CASE_TEXTS
    roles = ["assistant", "user", "a+b %\n<|im_end|>\n", None]
    turns = [(roles[i % 4], text) for i, text in enumerate(texts)]
    turns += [("assistant", text) for text in texts]
    messages_df = table(
        spark, "conversations", [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    formatted_col = F.col("formatted")
    segments = rows(
        plain(messages_df, segment_turns=100)
        .orderBy("segment")
        .select(
            parse_turns(formatted_col).alias("turns"),
            extract_masked_text(formatted_col, F.col("loss_spans")).alias("loss"),
        )
    )
    assert len(segments) == 5
    parsed_turns = [
        (turn["role"], turn["text"])
        for segment in segments
        for turn in segment["turns"]
    ]
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    assert "".join(segment["loss"] for segment in segments) == assistant_text


def test_handles_ties_duplicates_nulls_and_extra_columns(spark):
    records = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "x", "z"),
    ]
    messages_df = table(spark, "conversations", [*records, (None, -1, "user", "lost")])
    formatted_df = plain(
        messages_df.withColumns({"start": F.lit(9), "formatted": F.lit("clash")})
    )
    assert collect_tuples(
        formatted_df, "conv_id", "segment", parse_turns(F.col("formatted"))["text"]
    ) == [
        (None, -1, ["lost"]),
        (1, None, ["z"]),
        (1, 0, ["a", "a", "b"]),
    ]


def test_handles_missing_and_malformed_parts(spark):
    parts = [
        None,
        {"type": "video", "ref": "v"},
        {"type": "AUDIO", "seconds": float("nan")},
    ]
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [(1, 0, "u", None), (1, 1, "u", []), (1, 2, "u", parts)]
    )
    texts_col = parse_turns(F.col("formatted"))["text"]
    actual = collect_tuples(
        format_conversations(messages_df), texts_col, "attachment_tokens"
    )
    assert actual == [(["", "", "\n<|document|>\n<|audio|>"], 257)]
