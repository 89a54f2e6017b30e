"""Format conversations of typed content parts as training text, with loss masks and attachments.

Each turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its parts are separated by
newlines, and image, audio and document parts are rendered as placeholders such as ``<|image|>``.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Schema of a content part. Which fields apply depends on the part's type.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    values = {"type": F.lit(kind), **fields}
    if unknown := values.keys() - PART_FIELDS.keys():
        raise ValueError(f"content parts have no fields {sorted(unknown)}")
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape special tokens by adding one backslash to any run of them between ``<`` and ``|``.

    The run may be empty, so a plain ``<|`` is escaped too.
    """
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as template text and computes the token count of attachments.

    An attachment with a missing or invalid size counts as one patch, one token or one page.
    Subclass this for models that format attachments or count their tokens differently.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. Unknown types are documents if ``ref`` is set, otherwise text."""
        kind = F.lower(part["type"])
        return (
            F.when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .when((kind == "text") | part["ref"].isNull(), self.visit_text(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its special tokens escaped."""
        text = escape(F.coalesce(part["text"], F.lit("")))
        return _piece("text", text, F.lit(None), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        patches_x, patches_y = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        return self.attachment(
            "audio", part, _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return self.attachment(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, num_tokens: Column) -> Column:
        """Build a placeholder that the model's input layer expands to ``num_tokens`` tokens."""
        return _piece(kind, F.lit(f"<|{kind}|>"), part["ref"], num_tokens)


def format_conversations(
    messages: DataFrame,
    parts: Column | str = "parts",
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Apply the chat template to messages (``conv_id``, ``turn``, ``role`` and a ``parts`` array).

    Returns one row per conversation and ``segment`` of ``segment_turns`` turn numbers, so that no
    task has to hold an unbounded conversation. Concatenating the segments in order gives the full
    conversation. The other output columns are ``n_turns``, ``formatted``, ``loss_spans`` (start and
    length of each text part from ``loss_roles``), ``attachments`` (kind, ref, start and tokens of
    each placeholder, in order) and ``attachment_tokens``. Offsets are in code points from the start
    of the segment's text.

    Every input row is a turn; rows are not deduplicated. Ties on ``turn`` are broken by role and
    content, and null turns come last, in a null segment. A null role, text or parts array is
    treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    rendered_parts = F.transform(parts, lambda part: visitor.visit(part))
    turns = messages.select(
        "conv_id",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(rendered_parts, F.array()).alias("pieces"),
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    rendered = F.concat(header, F.array_join("pieces.text", "\n"), F.lit(TURN_END))
    preceding_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "pieces")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turns = turns.withColumn(
        "start", F.coalesce(F.sum(F.length(rendered)).over(preceding_window), F.lit(0))
    )
    has_loss = F.col("role").isin(list(loss_roles))
    spans = _compute_spans(F.col("pieces"), F.col("start") + F.length(header), has_loss)
    turn_struct = F.struct("start", rendered.alias("text"), spans.alias("spans"))
    segments = turns.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    segments = with_columns_evaluated_once(segments, spans=F.flatten("turns.spans"))
    loss_spans = F.filter("spans", lambda span: span["learned"])
    attachment_spans = F.filter("spans", lambda span: span["kind"] != "text")
    attachment_tokens = F.aggregate(
        attachment_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: F.try_add(acc, span["tokens"]),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        _select_fields(loss_spans, "start", "length").alias("loss_spans"),
        _select_fields(attachment_spans, "kind", "ref", "start", "tokens").alias(
            "attachments"
        ),
        attachment_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with each turn's ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2),
            lambda fields: F.struct(
                F.url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
            ),
        )

    turns = F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), "")
    return F.transform(turns, parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""
    texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def _piece(kind: str, text: Column, ref: Column, num_tokens: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        ref.cast("string").alias("ref"),
        num_tokens.cast("bigint").alias("tokens"),
    )


def _ceil_units(amount: Column) -> Column:
    return F.when((amount > 1) & (amount < float("inf")), F.ceil(amount)).otherwise(1)


def _compute_spans(pieces: Column, start_offset: Column, has_loss: Column) -> Column:
    """Compute the span of each rendered part of a turn, starting at ``start_offset``."""
    starts = F.aggregate(
        pieces,
        F.array(start_offset),
        lambda acc, piece: F.array_append(
            acc, F.element_at(acc, -1) + F.length(piece["text"]) + 1
        ),
    )
    return F.zip_with(
        pieces,
        F.slice(starts, 1, F.size(pieces)),
        lambda piece, start: F.struct(
            start.alias("start"),
            F.length(piece["text"]).cast("bigint").alias("length"),
            (has_loss & (piece["kind"] == "text")).alias("learned"),
            *(piece[name].alias(name) for name in ("kind", "ref", "tokens")),
        ),
    )


def _select_fields(records: Column, *names: str) -> Column:
    return F.transform(
        records, lambda record: F.struct(*(record[n].alias(n) for n in names))
    )
