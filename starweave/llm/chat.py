"""Format conversations of typed content parts as training text, using only Spark SQL functions.

A turn is rendered as ``<s>role<|sep|>body</s>``. The body has one part per line: text is written
verbatim, and an image, audio clip or document becomes a placeholder such as ``<|image|>``, which
the trainer later expands to the recorded number of tokens.

Text is escaped so that it cannot inject a turn or a placeholder. The first character of each
control string is replaced with a character entity, as is any ampersand that would be mistaken for
the start of one. All other characters are unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.frames import freeing_shuffles, store
from starweave.operators.numbering import code_book, number_rows
from starweave.operators.skew import find_hot_keys

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double,"
    " pages: int>"
)
TURN_START = "<s>"
ROLE_END = "<|sep|>"
TURN_END = "</s>"
TURNS_PER_SEGMENT = 256

# (character, entity, lookahead pattern that triggers escaping). The instruction brackets are not
# part of the template, but common tokenizers treat them as control tokens.
_ESCAPES = (
    ("&", "&amp;", "amp;|lt;|#91;"),
    ("<", "&lt;", r"/?s>|\|"),
    ("[", "&#91;", r"/?INST\]"),
)
_SEGMENT_KEYS = ("conv_id", "segment")
_SECTION_KEYS = (*_SEGMENT_KEYS, "section")


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type to a ``body`` and, for attachments, an ``n_tokens`` count.

    The fields describe the model's encoders. A missing or non-positive attachment size defaults to
    one patch, one second or one page. Token counts are capped at ``2**31 - 1``.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and parts without a type are treated as text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_attachment_placeholder("file", F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _rendered_part_struct(escape(part["text"]), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.ceil(_size_or_default(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _attachment_placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return _attachment_placeholder(
            "audio", F.ceil(_size_or_default(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment_placeholder(
            "document", _size_or_default(part["pages"]) * self.tokens_per_page
        )


def text_as_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` column in a single-element ``parts`` array."""
    null_fields = [F.lit(None)] * 5
    return turns.withColumn(
        "parts",
        F.array(F.struct(F.lit("text"), "text", *null_fields).cast(PART_SCHEMA)),
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (array of :data:`PART_SCHEMA`).

    A ``segment`` is a range of ``turns_per_segment`` turn numbers. If null or duplicate turn
    numbers give it more turns than that, it overflows into another ``section``. The result has one
    row per conversation, segment and section, so a very long conversation is spread across many
    rows and tasks regardless of its numbering. Concatenating their texts in order gives the full
    conversation. Offsets are zero-based code point positions in the row's text.

    - ``n_turns`` and the formatted ``text``.
    - ``loss_spans``: ``offset`` and ``length`` of each assistant text part.
    - ``attachments``: ``offset``, ``type``, ``uri`` and ``n_tokens`` of each placeholder, in order,
      with their total in ``attachment_tokens``.

    Every row counts as a turn, including duplicates. Null turn numbers sort last, and ties are
    broken by role and content. Null roles, texts and part lists are treated as empty, a part of
    unknown type becomes a one-token ``<|file|>``, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Texts are never truncated, and empty input returns no
    rows.
    """
    last_segment = F.lit(2**63 - 1)
    segmented_turns = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_segment), last_segment).alias(
            "segment"
        ),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        "parts",
    )
    is_text = F.col("n_tokens").isNull()
    is_assistant_text = is_text & (F.col("role") == "assistant")

    def aggregate_sections(positioned_turns: DataFrame) -> DataFrame:
        sectioned_turns = positioned_turns.withColumn(
            "section", F.floor(F.col("place") / turns_per_segment)
        )
        return (
            _render_parts(sectioned_turns, visitor)
            .groupBy(*_SECTION_KEYS)
            .agg(
                (F.max("place") % turns_per_segment + 1)
                .cast("bigint")
                .alias("n_turns"),
                F.array_join(_in_order(F.lit(True), "piece")["piece"], "").alias(
                    "text"
                ),
                _in_order(is_assistant_text, F.length("body").alias("length")).alias(
                    "loss_spans"
                ),
                _in_order(~is_text, "type", "uri", "n_tokens").alias("attachments"),
                F.zeroifnull(F.sum("n_tokens")).alias("attachment_tokens"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(aggregate_sections, _add_turn_positions(segmented_turns)),
    )


def audit_chats(segments: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_chats` and return counts and checksums per ``conv_id``.

    ``turns_sha256`` hashes the roles and texts of the ``n_turns`` turns, each followed by a
    newline. ``loss_sha256`` hashes the ``loss_chars`` code points under the loss mask. A digest
    cannot be computed from partial results, so unlike formatting, this collects each full
    conversation into one row.
    """
    turns = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    parsed_section = F.struct(
        "segment", "section", turns.alias("turns"), loss_text.alias("loss")
    )
    n_chars = F.length("text").cast("bigint")

    # Most conversations fit in their first section and do not need another shuffle.
    long_conv_ids = segments.filter("segment != 0 OR section != 0").selectExpr(
        "conv_id AS longer"
    )
    long_conv_ids = store(long_conv_ids.distinct(), "long-conversations")
    join_condition = F.col("conv_id").eqNullSafe(F.col("longer"))
    short_convs = segments.join(long_conv_ids, join_condition, "anti").select(
        "conv_id", F.array(parsed_section), n_chars
    )
    long_convs = (
        segments.join(long_conv_ids, join_condition, "semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(parsed_section)), F.sum(n_chars))
    )
    turns = F.flatten("found.turns")
    loss_text = F.array_join("found.loss", "")
    return (
        short_convs.union(long_convs)
        .toDF("conv_id", "found", "formatted_chars")
        .select(
            "conv_id",
            F.array_size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, body = (
            unescape(F.substring_index(turn, ROLE_END, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){TURN_START}(.*?){TURN_END}")),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return all text under the loss mask, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, (span["offset"] + 1).cast("int"), span["length"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``. Null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity, lookahead in _ESCAPES:
        escaped = F.regexp_replace(escaped, rf"\{character}(?={lookahead})", entity)
    return escaped


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for character, entity, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _add_turn_positions(turns: DataFrame) -> list[DataFrame]:
    """Add ``place``, the zero-based position of each turn within its segment.

    Hot (skewed) segments are returned as a separate DataFrame. They are range-sorted across many
    tasks, with a tie-breaker code so that identical rows can also be split between partitions.
    """
    sort_columns = [F.asc_nulls_last("turn"), "role", "parts"]
    turn_position = (
        F.row_number().over(Window.partitionBy(*_SEGMENT_KEYS).orderBy(*sort_columns))
        - 1
    )
    keyed_turns = turns.withColumn("key", F.struct(*_SEGMENT_KEYS))
    hot_keys = find_hot_keys(keyed_turns, "key")
    if not hot_keys:
        return [turns.withColumn("place", turn_position)]

    with freeing_shuffles(turns.sparkSession):
        hot_turns = code_book(keyed_turns.filter(hot_keys.match("key")), "code")
        numbered_turns, _ = number_rows(
            hot_turns, [*_SEGMENT_KEYS, *sort_columns, "code"], "position"
        )
    # Safe to broadcast: three numbers for each of at most MAX_HOT_KEYS segments.
    segment_starts = F.broadcast(
        numbered_turns.groupBy("key").agg(F.min("position").alias("start"))
    )
    return [
        keyed_turns.filter(~hot_keys.match("key")).withColumn("place", turn_position),
        numbered_turns.join(segment_starts, "key").withColumn(
            "place", F.col("position") - F.col("start")
        ),
    ]


def _render_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode turns into one row per part.

    ``piece`` is the rendered text including delimiters, and ``offset`` is where its body starts.
    """
    section_window = Window.partitionBy(*_SECTION_KEYS)
    parts = (
        turns.select("*", F.array_size("parts").alias("n_parts"))
        .select("*", F.posexplode_outer("parts").alias("index", "part"))
        .withColumn("visited", visitor.visit(F.col("part")))
        .select("*", "part.type", "part.uri", "visited.*")
    )
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    prefix = F.when(F.col("index") > 0, "\n").otherwise(header)
    suffix = F.when(F.col("index") < F.col("n_parts") - 1, "").otherwise(TURN_END)
    preceding_window = section_window.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum(F.length("piece")).over(preceding_window), F.lit(0))
    rendered_parts = parts.withColumn("piece", F.concat(prefix, "body", suffix))
    return rendered_parts.withColumn("offset", start_offset + F.length(prefix))


def _in_order(condition: Column, *fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct("offset", *fields))))


def _rendered_part_struct(body: Column, n_tokens: Column) -> Column:
    return F.struct(body.alias("body"), n_tokens.cast("bigint").alias("n_tokens"))


def _attachment_placeholder(part_type: str, n_tokens: Column) -> Column:
    return _rendered_part_struct(
        F.lit(f"<|{part_type}|>"), F.least(n_tokens, F.lit(2**31 - 1))
    )


def _size_or_default(size: Column) -> Column:
    return F.when((size > 0) & (size < float("inf")), size.cast("double")).otherwise(
        1.0
    )
