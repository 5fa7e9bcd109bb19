"""Format conversations as training text with loss flags, and validate their role order.

Long conversations are range-partitioned and split into blocks with equal turn counts, so the work
spreads across tasks however the turn numbers are distributed. The role state machine first runs
over each block from every possible state. Chaining those summaries gives each block's actual
entry state.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.ranking import with_group_row_number
from landloom.llm.chat_template import ChatTemplate, RoleStateMachine
from landloom.llm.columns import id_nulls_last, text_or_empty
from landloom.llm.tasks import map_rows
from landloom.schema import require_columns

_BLOCK_KEY = ("chat", "block")
_TURN_ORDER = ("turn", "role", "text")
_PIECE_SCHEMA = """
    conv_id bigint, first_turn bigint, n_turns bigint, is_last boolean, valid boolean,
    faults array<struct<position: bigint, state: string, role: string>>,
    segments array<struct<text: string, loss: boolean>>
"""
_SUMMARY_SCHEMA = """
    chat string, block bigint, turns bigint,
    runs array<struct<start: string, state: string, clean: boolean>>
"""
_ENTRY_STATE_TYPE = (
    "struct<position: bigint, state: string, clean: boolean, is_last: boolean>"
)
_DIGEST_FIELDS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
    "valid": "boolean",
}


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 4096,
    piece_chars: int = 1 << 19,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one row per conversation.

    ``text`` is the formatted conversation, and ``segments`` splits it into parts with a ``loss``
    flag each. ``faults`` lists the turns rejected by the template's state machine; they are still
    formatted. ``valid`` is true if there are no faults and the final state is an accepting state.

    A conversation that exceeds ``block_turns`` turns or ``piece_chars`` characters is split at turn
    boundaries into several pieces, ordered by ``first_turn``. ``valid`` is then cumulative, so the
    piece with ``is_last`` holds the result for the whole conversation.

    A null role or text is treated as empty, and a turn's text is never split. Null ``conv_id``s
    form one conversation, and null turn numbers sort last. Ties are broken by role and text, and
    duplicate rows count as separate turns. Other columns are ignored. Empty input returns no rows.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "the conversations")
    rows = turns.select(
        col("conv_id").cast("bigint"),
        concat_ws("", col("conv_id").cast("bigint")).alias("chat"),
        id_nulls_last("turn").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    ordered = _repartition_by_block(
        _assign_blocks(rows, template.roles, block_turns), *_TURN_ORDER
    )
    pieces = map_rows(
        ordered, partial(_format_blocks, template, piece_chars), _PIECE_SCHEMA
    )
    return pieces.withColumn("text", array_join("segments.text", ""))


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the output of ``format_chats`` to verify that nothing was lost or mislabelled.

    Per conversation, ``turns_sha256`` covers each role and text, both followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text that has the loss flag.

    Single-piece conversations are hashed before the shuffle. Partial digests cannot be merged,
    so the pieces of a longer conversation are streamed in order through a single task.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _DIGEST_FIELDS.items()
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"].alias(
        "trained"
    )
    pieces = formatted.select(
        "conv_id", "first_turn", "is_last", "valid", "text", loss_texts
    )

    def digest_single_piece_chats(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                _compute_digest(template, [row])
                if row["is_last"] and not row["first_turn"]
                else row
            )

    def digest_multi_piece_chats(rows: Iterator[dict]) -> Iterator[dict]:
        for _, chat in groupby(rows, itemgetter("conv_id")):
            first = next(chat)
            yield (
                first
                if first["text"] is None
                else _compute_digest(template, chain([first], chat))
            )

    partial_schema = f"{schema}, first_turn bigint, text string, trained array<string>"
    partial_results = map_rows(
        pieces, digest_single_piece_chats, partial_schema
    ).repartition("conv_id")
    return map_rows(
        partial_results.sortWithinPartitions("conv_id", "first_turn"),
        digest_multi_piece_chats,
        schema,
    )


def _repartition_by_block(rows: DataFrame, *sort_columns: str) -> DataFrame:
    return rows.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, *sort_columns
    )


def _assign_blocks(
    rows: DataFrame, machine: RoleStateMachine, block_turns: int
) -> DataFrame:
    """Add each turn's ``block`` and that block's ``entry`` state (null for unsplit chats)."""
    turn_counts = rows.groupBy("chat").count()
    long_chats = Dimension.measure(
        turn_counts.filter(col("count") > block_turns).select("chat")
    )
    block_defaults = {
        "block": lit(0).cast("bigint"),
        "entry": lit(None).cast(_ENTRY_STATE_TYPE),
    }
    if long_chats.rows.isEmpty():
        return rows.withColumns(block_defaults)

    # Duplicate rows are interchangeable, so the source partition id can spread them across ranges.
    long_chat_turns = long_chats.join_onto(
        rows.withColumn("origin", spark_partition_id()), ["chat"], "semi"
    )
    blocks = (
        with_group_row_number(
            long_chat_turns, ["chat"], [*_TURN_ORDER, "origin"], "place"
        )
        .withColumn("block", expr(f"(place - 1) div {block_turns:d}"))
        .drop("origin", "place")
    )
    short_chat_turns = long_chats.join_onto(rows, ["chat"], "anti").withColumns(
        block_defaults
    )
    return short_chat_turns.unionByName(_with_entry_states(blocks, machine))


def _with_entry_states(rows: DataFrame, machine: RoleStateMachine) -> DataFrame:
    """Add each block's starting position and entry state."""
    roles = rows.select(*_BLOCK_KEY, "turn", "role")
    summaries = map_rows(
        _repartition_by_block(roles, "turn", "role"),
        partial(_summarise_blocks, machine),
        _SUMMARY_SCHEMA,
    )
    entry_states = map_rows(
        summaries.repartition("chat").sortWithinPartitions(*_BLOCK_KEY),
        partial(_compute_entry_states, machine),
        f"chat string, block bigint, entry {_ENTRY_STATE_TYPE}",
    )
    return join_dimension(rows, entry_states, _BLOCK_KEY, "left")


def _summarise_blocks(
    machine: RoleStateMachine, rows: Iterator[dict]
) -> Iterator[dict]:
    for (chat, block), turns in groupby(rows, itemgetter(*_BLOCK_KEY)):
        runs = [
            {"start": state, "state": state, "clean": True}
            for state in machine.transitions
        ]
        n_turns = 0
        for turn in turns:
            n_turns += 1
            for run in runs:
                run["state"], allowed = machine.step(run["state"], turn["role"])
                run["clean"] &= allowed
        yield {"chat": chat, "block": block, "turns": n_turns, "runs": runs}


def _compute_entry_states(
    machine: RoleStateMachine, summaries: Iterator[dict]
) -> Iterator[dict]:
    for chat, blocks in groupby(summaries, itemgetter("chat")):
        position, state, valid = 0, machine.start, True
        block = next(blocks)
        while block:
            next_block = next(blocks, None)
            entry_state = (position, state, valid, next_block is None)
            yield {"chat": chat, "block": block["block"], "entry": entry_state}
            run = {run["start"]: run for run in block["runs"]}[state]
            position = position + block["turns"]
            state = run["state"]
            valid = valid & run["clean"]
            block = next_block


def _format_blocks(
    template: ChatTemplate, piece_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    machine = template.roles
    default_entry = (0, machine.start, True, True)
    for _, turns in groupby(rows, itemgetter(*_BLOCK_KEY)):
        turn = next(turns)
        conv_id = turn["conv_id"]
        entry_state = turn["entry"]
        position, state, valid, is_last_block = (
            entry_state.values() if entry_state else default_entry
        )
        while turn:
            first_turn = position
            segments = []
            faults = []
            n_chars = 0
            while turn and n_chars <= piece_chars:
                state, allowed = machine.step(state, turn["role"])
                if not allowed:
                    faults.append((position, state, turn["role"]))
                turn_segments = template.segments(turn["role"], turn["text"])
                segments += turn_segments
                n_chars += sum(len(text) for text, _ in turn_segments)
                position += 1
                turn = next(turns, None)
            valid &= not faults
            is_last_piece = is_last_block and turn is None
            yield {
                "conv_id": conv_id,
                "first_turn": first_turn,
                "n_turns": position - first_turn,
                "is_last": is_last_piece,
                "valid": valid and (not is_last_piece or state in machine.accepting),
                "faults": faults,
                "segments": segments,
            }


def _compute_digest(template: ChatTemplate, pieces: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["text"])
        for role, text in template.parse(piece["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for text in map(template.unescaped, piece["trained"]):
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": piece["conv_id"],
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid": piece["valid"],
    }
