"""Format conversations as training windows within a token budget.

Window boundaries come from prefix sums of per-turn token counts and always fall between turns. Each
window repeats the system turn and recent history as context. The loss mask covers only assistant
text that is new in the window, so every response is trained on exactly once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from shopmart.functions.frames import union_by_name
from shopmart.llm.arrays import lengths_to_offsets, run_offsets
from shopmart.llm.chat_template import (
    TURN_SUFFIX,
    TURN_START,
    escape,
    parse_turns,
    role_line,
    unescape,
)
from shopmart.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    map_batches,
    rebatch_by_group,
)
from shopmart.llm.tokens import TOKEN_BLOCK_BYTES, Encoder, broadcast_vocabulary
from shopmart.operators.running import with_running_aggregates
from shopmart.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
WINDOWS_SCHEMA = """conv_id long, first_turn long, n_repeated int, text string,
    loss_spans array<struct<start: long, end: long>>, token_ids array<int>,
    loss_mask array<boolean>, over_budget boolean"""
AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and the turn and token limits of its repeated history.

    A new window also starts every `section_turns` turns, so the sections of a very long
    conversation can be formatted by separate tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("A section must have more turns than the history")

    def windows(
        self, token_counts: Sequence[int], pinned: int, start: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield the turn indices (history start, first new turn, exclusive end) of each window.

        `token_counts` has one entry per turn. The first `pinned` turns appear in every window.
        """
        prefix_sums = [0, *accumulate(token_counts)]
        available_tokens = self.tokens - prefix_sums[pinned]
        while start < len(token_counts):
            history_budget = min(
                self.history_tokens, available_tokens - token_counts[start]
            )
            min_history_start = min(
                bisect_left(prefix_sums, prefix_sums[start] - history_budget), start
            )
            history_start = max(min_history_start, start - self.history_turns, pinned)
            budget_end = (
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1
            )
            end = min(max(budget_end, start + 1, pinned + 1), len(token_counts))
            yield history_start, start, end
            start = end


class _RenderedTurn(NamedTuple):
    """A rendered turn. Its body spans `own_chars` in code points and `own_ids` in tokens."""

    position: int
    role: str
    text: str
    ids: np.ndarray
    own_chars: tuple[int, int]
    own_ids: tuple[int, int]


def format_conversations(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Return one row per training window, given turns with `conv_id`, `turn`, `role` and `text`.

    Each window has formatted `text` with `loss_spans` in code points, and `token_ids` with a
    `loss_mask`. The turn start and end tokens use the first two IDs after the vocabulary. The first
    `n_repeated` turns are context, and `first_turn` is the next turn's 0-based conversation index.
    Nothing is truncated: a turn that does not fit gets its own window, flagged `over_budget`.

    Turns are ordered by `turn` with nulls last, then by role and text. A null role or text is
    treated as empty, duplicate rows are separate turns, and rows with a null `conv_id` are dropped.
    """
    string_cols = [col(name).cast("string") for name in ("role", "text")]
    df = turns_df.select(col("conv_id").cast("long"), "turn", *string_cols).filter(
        "conv_id IS NOT NULL"
    )
    df = df.fillna({"role": "", "text": ""})
    oversized_df = (
        df.groupBy("conv_id").count().filter(col("count") > budget.section_turns)
    )
    oversized_df = materialize(oversized_df)
    sort_keys = [asc_nulls_last("turn"), asc("role"), asc("text")]
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys)) - 1
    section_dfs = [
        df.join(oversized_df, "conv_id", "left_anti")
        .withColumns({"section": lit(0), "position": position})
        .sortWithinPartitions("conv_id", *sort_keys)
    ]
    if not oversized_df.isEmpty():
        section_dfs.append(
            _partition_into_sections(
                df.join(oversized_df, "conv_id"), sort_keys, budget
            )
        )
    vocabulary_bc = broadcast_vocabulary(turns_df.sparkSession, vocabulary)
    format_batches = partial(_format_sections, budget=budget, vocabulary=vocabulary_bc)
    columns = ["conv_id", "section", "position", "role", "text"]
    return union_by_name(
        map_batches(section_df.select(columns), format_batches, WINDOWS_SCHEMA)
        for section_df in section_dfs
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Compute counts and checksums from each conversation's windows to reconcile with the source.

    `turns_sha256` hashes the role, newline, text and newline of each non-repeated turn, and
    `loss_sha256` hashes the unescaped text under the loss mask. Hashing is sequential, so one task
    streams through all windows of a conversation in constant memory.
    """
    sorted_df = windows_df.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_df = sorted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(sorted_df, _audit_batches, AUDIT_SCHEMA)


def _partition_into_sections(
    df: DataFrame, sort_keys: list, budget: WindowBudget
) -> DataFrame:
    """Partition turns into sorted sections, replicating the system turn and history into each."""
    df = materialize(df.withColumn("copy", monotonically_increasing_id()))
    indexed_df = with_running_aggregates(
        df, ["conv_id"], [*sort_keys, asc("copy")], {"position": lit(1)}
    )
    section_size = budget.section_turns
    last_use = f"""IF(position = 0 AND role = '{SYSTEM}', count - 1,
        least(position + {budget.history_turns}, count - 1))"""
    section_ids = expr(
        f"explode(sequence(position DIV {section_size}, {last_use} DIV {section_size}))"
    )
    partitioned_df = indexed_df.withColumn("section", section_ids).repartition(
        "conv_id", "section"
    )
    return partitioned_df.sortWithinPartitions("conv_id", "section", "position")


def _format_sections(
    batches: Batches, budget: WindowBudget, vocabulary: Broadcast
) -> Iterator[Columns]:
    encoder = None
    for batch, offsets in rebatch_by_group(batches, "conv_id", "section"):
        encoder = encoder or Encoder(vocabulary.value)
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            offsets[:-1]
        ]
        for group_start, group_end in pairwise(
            run_offsets(byte_offsets // TOKEN_BLOCK_BYTES)
        ):
            block = batch[offsets[group_start] : offsets[group_end]]
            turns, windows = _render_turns(block, encoder), []
            for start, end in pairwise(
                offsets[group_start : group_end + 1] - offsets[group_start]
            ):
                conv_id, section = (
                    block[name][start].as_py() for name in ("conv_id", "section")
                )
                section_windows = _build_windows(
                    turns[start:end], section * budget.section_turns, budget
                )
                windows += [
                    {"conv_id": conv_id, **window} for window in section_windows
                ]
            yield _rows_to_columns(windows)


def _render_turns(block: pa.RecordBatch, encoder: Encoder) -> list[_RenderedTurn]:
    roles = block["role"].to_pylist()
    role_lines = list(map(role_line, roles))
    bodies = list(map(escape, block["text"].to_pylist()))
    offsets, token_ids = encoder.encode(pa.array([*role_lines, *bodies, "\n"]))
    *segments, newline_ids = np.split(token_ids.astype(np.int32), offsets[1:-1])
    start_id, end_id = np.int32([[0], [1]]) + encoder.vocabulary_size
    turns = []
    for i, position in enumerate(block["position"].to_pylist()):
        header = TURN_START + role_lines[i]
        role_ids = segments[i]
        body_ids = segments[len(block) + i]
        turn_ids = np.concatenate([start_id, role_ids, body_ids, end_id, newline_ids])
        body_char_span = len(header), len(header) + len(bodies[i])
        body_token_span = 1 + len(role_ids), 1 + len(role_ids) + len(body_ids)
        text = header + bodies[i] + TURN_SUFFIX
        turns.append(
            _RenderedTurn(
                position, roles[i], text, turn_ids, body_char_span, body_token_span
            )
        )
    return turns


def _build_windows(
    turns: list[_RenderedTurn], section_start: int, budget: WindowBudget
) -> Iterator[dict]:
    pinned = int(turns[0].position == 0 and turns[0].role == SYSTEM)
    n_context_turns = sum(turn.position < section_start for turn in turns)
    for history_start, start, end in budget.windows(
        [len(t.ids) for t in turns], pinned, n_context_turns
    ):
        window_turns, first_turn = (
            turns[:pinned] + turns[history_start:end],
            turns[start].position,
        )
        token_ids = np.concatenate([turn.ids for turn in window_turns])
        loss_spans = []
        loss_mask = np.zeros(len(token_ids), bool)
        char_offset = 0
        token_offset = 0
        for turn in window_turns:
            if turn.role == ASSISTANT and turn.position >= first_turn:
                loss_spans.append(
                    (char_offset + turn.own_chars[0], char_offset + turn.own_chars[1])
                )
                loss_mask[
                    token_offset + turn.own_ids[0] : token_offset + turn.own_ids[1]
                ] = True
            char_offset = char_offset + len(turn.text)
            token_offset = token_offset + len(turn.ids)
        yield {
            "first_turn": first_turn,
            "n_repeated": sum(turn.position < first_turn for turn in window_turns),
            "text": "".join(turn.text for turn in window_turns),
            "loss_spans": loss_spans,
            "token_ids": token_ids,
            "loss_mask": loss_mask,
            "over_budget": len(token_ids) > budget.tokens,
        }


def _audit_batches(batches: Batches) -> Iterator[Columns]:
    windows = (window for block in iter_blocks(batches) for window in block.to_pylist())
    audits = (
        _audit_conversation(*group) for group in groupby(windows, itemgetter("conv_id"))
    )
    while audit_rows := list(islice(audits, 1000)):
        yield _rows_to_columns(audit_rows)


def _audit_conversation(conv_id: int, windows: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
