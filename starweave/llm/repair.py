"""Repair the turn structure of conversations with a parallel Viterbi search.

A conversation of any length is split into chunks, which are solved in parallel from a speculative
cost vector. Fix-up passes then recompute each chunk from the next chunk's vector, until the two
differ only by a constant. That usually takes a few rows, as products of cost matrices converge to
rank one (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank
convergence", 2014). If they do not converge, as in a monologue, the chunks' transfer matrices are
multiplied in a logarithmic number of steps. The reconciled costs are then used to trace the optimal
path from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starweave.llm import viterbi
from starweave.llm.frames import freeing_shuffles, store
from starweave.llm.kernels import limit_arrow_batch_size
from starweave.operators.numbering import number_rows

CHUNK_ROWS = 256
MAX_FIXUP_ROUNDS = 3

DEFECT_TYPES = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
_CHUNK_KEYS = ["conversation", "chunk"]
_WHITE_SPACE = " \t\n\v\f\r"
# Rows with the same turn and role sort by a text prefix of this length, then by the text's digest.
_SORT_PREFIX_CHARS = 64
_SUMMARY_BATCH_SIZE = 1024


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Compute the minimum-cost edits that make the roles in each conversation alternate.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. The result has one row
    per edit, and ``step`` gives the order of the edits within a conversation:

    - ``edit`` is K (keep, cost 0), R (change role, 1), D (delete, 2) or I (insert an empty turn,
      5). A truncated row costs 5 more unless deleted. Ties between plans are broken in ASCII order.
    - ``turn``, ``role`` and ``text`` come from the input row and are null for an insert.
      ``new_turn`` (zero-based) and ``new_role`` are the repaired values, and null for a deletion.
    - ``fault`` is the first that applies: ``blank``, ``duplicate`` (same role and text as an
      earlier row), or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
      rows must be deleted.
    - ``is_illegal`` is true if the role cannot follow the previous one, comparing first letters.
      ``gap`` is the count of turn numbers missing before the row.
    - ``n_rows`` is 1, except for the extra copies of an exact duplicate row, which share one
      deletion. ``cost`` covers all of them.
    - ``chunk`` identifies the range of rows containing the edit, and ``is_whole`` is true if that
      chunk holds the entire conversation. The result is partitioned by ``chunk``.

    Null turns sort first, and ties are broken by role and text. A null role or text is treated as
    empty, and null ids form one conversation. Other columns are ignored, and an empty table yields
    no edits. Long conversations are split across tasks, so each task sees only its own portion.
    """
    rows = _in_order(turns)
    annotations_df = store(_classify_turns(rows), "turn-notes")
    copy_deletions = annotations_df.where("n_copies > 0").select(
        "position",
        F.lit(viterbi.DELETE_COPIES).alias("order"),
        F.lit("D").alias("edit"),
    )
    steps = _find_min_cost_edits(annotations_df).unionByName(
        copy_deletions, allowMissingColumns=True
    )

    edit = F.col("edit")
    is_copy = F.col("order") == viterbi.DELETE_COPIES
    has_input_row = edit != "I"
    is_row_edit = F.col("order") == viterbi.OWN_EDIT
    defect = F.when(is_copy & ~F.col("fault").eqNullSafe("blank"), "duplicate")
    defect = defect.when(has_input_row, F.col("fault"))
    n_rows = F.when(is_copy, F.col("n_copies")).otherwise(1)
    edit_cost = F.coalesce(
        *[F.when(edit == name, cost) for name, cost in viterbi.EDIT_COSTS.items()]
    )
    truncation_cost = F.when(
        (edit != "D") & (defect == "truncated"), viterbi.TRUNCATION_COST
    ).otherwise(0)
    expected_role = F.when(F.col("state") == viterbi.AFTER_USER, "user").otherwise(
        "assistant"
    )
    return _attach_rows_to_steps(steps, rows, annotations_df).select(
        "conversation.conv_id",
        F.struct("position", "order").alias("step"),
        "edit",
        *[
            F.when(has_input_row, F.col(name)).alias(name)
            for name in ("turn", "role", "text")
        ],
        F.when(edit != "D", F.col("n_turns") - 1).alias("new_turn"),
        F.when(edit == "K", F.col("role"))
        .when(edit != "D", expected_role)
        .alias("new_role"),
        defect.alias("fault"),
        (is_copy | is_row_edit & F.col("is_illegal")).alias("is_illegal"),
        F.when(is_row_edit, F.col("gap")).otherwise(0).alias("gap"),
        n_rows.alias("n_rows"),
        (n_rows * edit_cost + truncation_cost).alias("cost"),
        "chunk",
        "is_whole",
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Apply a :func:`plan_repairs` result, returning ``conv_id``, ``turn``, ``role`` and ``text``."""
    return plan.where("edit != 'D'").selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "coalesce(text, '') AS text"
    )


def summarise_repairs(plan: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one summary row per ``conv_id`` in a :func:`plan_repairs` result or ``conversations``.

    Each row has the total ``gaps`` (capped at the maximum bigint), the counts of ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` rows, and the total ``cost``. ``audit`` lists the
    edits in order, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A
    conversation without rows has zero counts, no edits and the digest of the empty string.

    Single-chunk conversations are hashed in their current partition. SHA-256 cannot be computed in
    parallel, so the chunks of a longer conversation are streamed through one task.
    """
    limit_arrow_batch_size(plan.sparkSession)
    line = F.concat("new_role", F.lit(":"), F.coalesce("text", F.lit("")))
    delimited_line = F.concat(F.when(F.col("new_turn") > 0, "\n").otherwise(""), line)
    edit_codes = F.repeat("edit", F.col("n_rows").cast("int"))
    step = F.struct("step", edit_codes.alias("audit"), delimited_line.alias("line"))
    chunks = plan.groupBy("chunk", "conv_id", "is_whole").agg(
        F.sum("gap").alias("gaps"),
        *[
            F.sum(F.when(F.col("fault") == name, F.col("n_rows"))).alias(name)
            for name in DEFECT_TYPES
        ],
        F.sum(F.when(F.col("is_illegal"), F.col("n_rows"))).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(step)).alias("steps"),
    )
    concat_columns = {
        name: F.array_join(f"steps.{name}", "").cast("binary")
        for name in ("audit", "line")
    }
    sorted_chunks = (
        chunks.withColumns(concat_columns)
        .withColumn("digest", F.when(F.col("is_whole"), F.sha2("line", 256)))
        .withColumn("line", F.when(~F.col("is_whole"), F.col("line")))
        .drop("steps", "is_whole")
        .unionByName(
            conversations.select("conv_id").distinct(), allowMissingColumns=True
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    id_type = sorted_chunks.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {count_fields}, audit string, repaired_sha256 string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = starmap(
            _summarise_conversation, groupby(rows, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, _SUMMARY_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(summary_batch, arrow_schema)

    return sorted_chunks.mapInArrow(summarise_partition, schema)


def _summarise_conversation(conv_id: object, chunks: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audit = bytearray()
    hasher = hashlib.sha256()
    precomputed_digest = None
    for chunk in chunks:
        for name in _COUNT_COLUMNS:
            counts[name] = min(counts[name] + int(chunk[name] or 0), 2**63 - 1)
        audit += chunk["audit"] or b""
        hasher.update(chunk["line"] or b"")
        precomputed_digest = precomputed_digest or chunk["digest"]
    string_fields = {
        "audit": audit.decode(),
        "repaired_sha256": precomputed_digest or hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **string_fields}


def _in_order(turns: DataFrame) -> DataFrame:
    """Deduplicate rows, count the extra copies in ``n_copies`` and assign a global ``position``."""
    deduplicated = turns.groupBy(
        # Wrap the id in a struct so that null ids compare equal in joins.
        F.struct("conv_id").alias("conversation"),
        "turn",
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ],
    ).agg((F.count("*") - 1).alias("n_copies"))
    sort_keys = [
        "conversation.conv_id",
        "turn",
        "role",
        F.left("text", F.lit(_SORT_PREFIX_CHARS)),
        "digest",
    ]
    with_digest = deduplicated.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with freeing_shuffles(turns.sparkSession):
        return number_rows(with_digest, sort_keys, "position")[0]


def _classify_turns(rows: DataFrame) -> DataFrame:
    """Annotate each ``position`` with its row's defects and its Viterbi input ``symbol``."""
    role_initial = F.left("role", F.lit(1)).alias("initial")
    first_occurrences = rows.groupBy("conversation", "role", "digest").agg(
        F.min("position").alias("position")
    )
    previous_row = F.struct("conversation", "turn", role_initial).alias("before")
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("ending")
    annotated = (
        rows.select(
            "position", "conversation", "turn", "n_copies", role_initial, last_char
        )
        .join(
            first_occurrences.select("position", F.lit(True).alias("is_first")),
            "position",
            "left",
        )
        .join(
            rows.select((F.col("position") + 1).alias("position"), previous_row),
            "position",
            "left",
        )
    )
    defect = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    role_code = F.when(
        F.col("initial").isin("s", "u", "a"), F.col("initial")
    ).otherwise("x")
    symbol = F.when(defect.isNull(), role_code).when(
        defect == "truncated", F.upper(role_code)
    )
    is_same_conversation = F.col("before.conversation").eqNullSafe(
        F.col("conversation")
    )
    is_valid_transition = F.concat("before.initial", "initial").isin("su", "ua", "au")
    n_missing_turns = F.col("turn").cast("decimal(20)") - F.col("before.turn") - 1
    return annotated.select(
        "position",
        "conversation",
        "n_copies",
        defect.alias("fault"),
        symbol.otherwise("-").alias("symbol"),
        is_same_conversation.alias("continues"),
        (is_same_conversation & ~is_valid_transition).alias("is_illegal"),
        F.greatest(F.when(is_same_conversation, n_missing_turns), F.lit(0)).alias(
            "gap"
        ),
    )


def _attach_rows_to_steps(
    steps: DataFrame, rows: DataFrame, annotations_df: DataFrame
) -> DataFrame:
    """Attach the input row and annotation at each step's position, partitioned by ``chunk``.

    A join would hash-partition the texts by position, so reading them in order would need a second
    shuffle. Instead, each row and its annotation are unioned with the steps, sorted just before
    them and forward-filled.
    """
    input_rows = rows.select(
        "position", F.struct("turn", "role", "text").alias("given")
    )
    annotation = F.struct(
        "conversation", "n_copies", "fault", "is_illegal", "gap"
    ).alias("note")
    events = steps.unionByName(input_rows, allowMissingColumns=True)
    events = events.unionByName(
        annotations_df.select("position", annotation), allowMissingColumns=True
    )
    chunk_window = Window.partitionBy("chunk").orderBy("position", "order")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in ("given", "note", "is_whole")
    }
    return (
        events.withColumn("chunk", F.expr(f"position div {CHUNK_ROWS}"))
        .withColumns(forward_filled)
        .where(F.col("edit").isNotNull())
        .select(*steps.columns, "chunk", "given.*", "note.*")
    )


def _find_min_cost_edits(annotations_df: DataFrame) -> DataFrame:
    """Return each edit's ``position`` and ``order``, and the resulting ``state`` and ``n_turns``."""
    limit_arrow_batch_size(annotations_df.sparkSession)
    chunks = _compute_speculative_costs(annotations_df)
    is_whole = F.col("is_last") & ~F.col("continues")
    with_entry_state = chunks.where(is_whole).withColumns(
        {"state": F.lit(viterbi.START), "n": F.lit(0)}
    )
    partial_chunks = chunks.where(~is_whole)
    longest = (
        partial_chunks.groupBy("conversation").count().agg(F.max("count")).first()[0]
    )
    if longest:
        with_entry_state = with_entry_state.unionByName(
            _add_entry_states(_reconcile_chunk_costs(partial_chunks, longest), longest)
        )

    steps_type = (
        "array<struct<row: int, order: int, edit: string, state: int, n_turns: bigint>>"
    )
    steps = _make_chunk_udf(viterbi.trace, steps_type)(
        "symbols", "costs", "state", "n", "is_last"
    )
    traced = with_entry_state.select(
        "start", is_whole.alias("is_whole"), steps.alias("steps")
    )
    traced = traced.select("start", "is_whole", F.inline("steps"))
    return traced.withColumn("position", F.col("start") + F.col("row")).drop(
        "start", "row"
    )


def _compute_speculative_costs(annotations_df: DataFrame) -> DataFrame:
    """Return each chunk's ``symbols`` and ``costs``; costs are speculative unless ``is_last``."""
    symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]
    chunks = annotations_df.groupBy(
        "conversation", F.expr(f"position div {CHUNK_ROWS}").alias("chunk")
    ).agg(
        F.min("position").alias("start"),
        F.every("continues").alias("continues"),
        F.array_join(symbols, "").alias("symbols"),
    )
    non_final_chunks = annotations_df.where(
        F.col("continues") & (F.col("position") % CHUNK_ROWS == 0)
    ).selectExpr(
        "conversation", f"position div {CHUNK_ROWS} - 1 AS chunk", "false AS is_last"
    )
    chunks = chunks.join(non_final_chunks, _CHUNK_KEYS, "left").fillna(
        {"is_last": True}
    )
    end_costs = F.when(F.col("is_last"), F.lit(viterbi.END_COSTS)).otherwise(
        F.lit(viterbi.SPECULATIVE_COSTS)
    )
    return store(
        chunks.withColumn("costs", _backward_costs("symbols", end_costs)), "chunks"
    )


def _reconcile_chunk_costs(chunks: DataFrame, longest: int) -> DataFrame:
    """Recompute ``costs`` so that each chunk's last cost vector equals the next chunk's first."""
    is_stale = F.col("end") != F.element_at("costs", -1)

    def recompute_stale_chunks(with_end_costs: DataFrame) -> DataFrame:
        costs = _backward_costs("symbols", "end", "costs")
        recomputed = with_end_costs.where(is_stale).withColumn("costs", costs)
        return store(
            with_end_costs.where(F.col("is_last") | ~is_stale)
            .union(recomputed)
            .drop("end"),
            "chunks",
        )

    for fixup_round in range(MAX_FIXUP_ROUNDS + 1):
        with_end_costs = _add_neighbour_value(chunks, 1, F.col("costs")[0].alias("end"))
        if with_end_costs.where(is_stale).isEmpty():
            return chunks
        if fixup_round < MAX_FIXUP_ROUNDS:
            chunks = recompute_stale_chunks(with_end_costs)

    matrix = _make_chunk_udf(viterbi.transfer_matrix, "array<array<bigint>>")(
        "symbols", "is_last"
    )
    min_plus_product = F.expr(
        f"transform(other, onward -> transform(onward, (_, state) -> least({viterbi.UNREACHABLE},"
        " array_min(zip_with(own, onward, (to, rest) -> to[state] + rest)))))"
    )
    suffix_products = _composed(chunks, matrix, min_plus_product, 1, longest)
    end_costs = F.expr(
        "transform(own[0], cost -> tinyint(cost - array_min(own[0])))"
    ).alias("end")
    return recompute_stale_chunks(
        _add_neighbour_value(chunks, 1, end_costs, suffix_products)
    )


def _add_entry_states(chunks: DataFrame, longest: int) -> DataFrame:
    """Add each chunk's entry ``state`` on the optimal path and the count ``n`` of prior turns."""
    exit_states = _make_chunk_udf(
        viterbi.exits, "array<struct<state: int, n: bigint>>"
    )("symbols", "costs")
    composed_exits = F.expr(
        "transform(other, at -> struct(own[at.state].state AS state, at.n + own[at.state].n AS n))"
    )
    prefix_exits = _composed(chunks, exit_states, composed_exits, -1, longest)
    entry_state = F.col("own")[viterbi.START].alias("entry")
    with_entry_state = _add_neighbour_value(
        chunks, -1, entry_state, prefix_exits
    ).select(*chunks.columns, "entry.*")
    return with_entry_state.fillna({"state": viterbi.START, "n": 0})


def _composed(
    chunks: DataFrame, own: Column, combined: Column, direction: int, longest: int
) -> DataFrame:
    """Run a parallel prefix scan of the chunks' ``own`` values in ``direction``, by doubling."""
    values = store(chunks.select(*_CHUNK_KEYS, own.alias("own")), "composed")
    for power in range((longest - 1).bit_length()):
        paired = _add_neighbour_value(
            values, direction * 2**power, F.col("own").alias("other")
        )
        values = store(
            paired.select(*_CHUNK_KEYS, F.coalesce(combined, "own").alias("own")),
            "composed",
        )
    return values


def _add_neighbour_value(
    chunks: DataFrame, offset: int, value: Column, source: DataFrame | None = None
) -> DataFrame:
    """Left-join ``value`` from the chunk at ``offset`` in ``source`` (default: ``chunks``)."""
    shifted_chunk = (F.col("chunk") - offset).alias("chunk")
    neighbours = (chunks if source is None else source).select(
        "conversation", shifted_chunk, value
    )
    return chunks.join(neighbours, _CHUNK_KEYS, "left")


def _backward_costs(*columns: Column | str) -> Column:
    return _make_chunk_udf(viterbi.backward_costs, "array<array<tinyint>>")(*columns)


def _make_chunk_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return F.arrow_udf(apply, return_type)
