"""Chat template formatting for training data, using only built-in Spark functions.

A template defines each role's markers, which roles contribute to the loss, and the allowed turn
orders as a finite-state machine. Turns are processed in blocks. Each block's roles are reduced to
a transition map from entry state to exit state. These maps are composed within sections of blocks,
then across sections, so a long conversation is validated without collecting its turns in one row.
Only `assemble_conversations` does that, since it outputs a single text.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    inline,
    length,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sign,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from starloom.llm.columns import sanitize_utf8

TURNS_PER_BLOCK = 128
BLOCKS_PER_SECTION = 512

START_STATE = "start"
INVALID_STATE = "invalid"


@dataclass(frozen=True)
class RoleMarkers:
    """A role's opening and closing markers, and whether its text contributes to the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are formatted and which turn orders are valid.

    `transitions` maps a state and role to the next state, beginning at "start". Any unlisted role
    leads permanently to "invalid". A conversation is complete if it ends in a `final` state. A role
    without its own markers is written by name using the three `other_role` markers. With
    `loss_on_closing`, the loss includes the closing marker, so the model learns to end its turn.

    Control strings are the markers stripped of surrounding whitespace. Text is escaped by doubling
    backslashes and inserting one after the first character of each control string.
    """

    beginning: str
    roles: Mapping[str, RoleMarkers]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final: tuple[str, ...]
    loss_on_closing: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls()):
            raise ValueError(
                "a control string needs two characters at least, and no backslash"
            )

    def controls(self) -> list[str]:
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        bos_markers = [self.beginning] if self.beginning else []
        return sorted(
            {
                marker.strip()
                for marker in (*bos_markers, *role_markers, *self.other_role)
            }
        )

    def states(self) -> list[str]:
        target_states = [
            state for by_role in self.transitions.values() for state in by_role.values()
        ]
        return sorted({START_STATE, INVALID_STATE, *target_states})

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by `role`."""
        cases = [
            when((state == from_state) & (role == name), lit(to_state))
            for from_state, by_role in self.transitions.items()
            for name, to_state in by_role.items()
        ]
        return coalesce(*cases, lit(INVALID_STATE))

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls()
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as three (`text`, `loss`) segments: opening, content and closing."""
        prefix, separator, suffix = map(lit, self.other_role)
        opening = concat(prefix, self.escape(role), separator)
        closing = suffix
        for name, markers in self.roles.items():
            opening = when(role == name, markers.opening).otherwise(opening)
            closing = when(role == name, markers.closing).otherwise(closing)
        loss = role.isin([name for name, markers in self.roles.items() if markers.loss])
        return array(
            _segment(opening, lit(False)),
            _segment(self.escape(text), loss),
            _segment(closing, loss & lit(self.loss_on_closing)),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (`role`, `text`) structs."""
        prefix, separator, suffix = map(re.escape, self.other_role)
        fallback_pattern = f"{prefix}(.*?){separator}(.*?){suffix}"
        role_patterns = [
            f"{re.escape(m.opening)}.*?{re.escape(m.closing)}"
            for m in self.roles.values()
        ]

        def parse_turn(turn: Column) -> Column:
            role, text = [
                regexp_extract(turn, f"(?s){fallback_pattern}", group)
                for group in (1, 2)
            ]
            role = self.unescape(role)
            for name, markers in self.roles.items():
                content_length = length(turn) - len(markers.opening + markers.closing)
                content = substring(turn, len(markers.opening) + 1, content_length)
                role = when(turn.startswith(markers.opening), name).otherwise(role)
                text = when(turn.startswith(markers.opening), content).otherwise(text)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        turns = regexp_extract_all(
            formatted, lit("(?s)" + "|".join([*role_patterns, fallback_pattern])), 0
        )
        return transform(turns, parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleMarkers("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": RoleMarkers("[INST] ", " [/INST]"),
        "assistant": RoleMarkers("[RESP] ", "</s>", loss=True),
        "tool": RoleMarkers("[TOOL] ", " [/TOOL]"),
    },
    other_role=("[ROLE]", "[/ROLE] ", " [/TURN]"),
    transitions={
        START_STATE: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final=("answered",),
)


def format_blocks(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Validate and format (conv_id, turn, role, text) rows, grouped into blocks by turn number.

    Each output row has conv_id, `block_no` (1-based), `n_blocks`, `n_turns`, the `segments` with
    their loss flags, the `state` after the block, and `valid_turns`: the number of its turns that
    precede the conversation's first out-of-order turn. Invalid turns are still formatted.

    A null text or role is treated as an empty string. Null turn numbers sort last. Rows with
    duplicate turn numbers are all kept, ordered by role and text. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    block_index = floor(turn_number / turns_per_block).alias("place")
    rows = turns.select(
        struct("conv_id", block_index).alias("block"),
        turn_number.alias("turn"),
        sanitize_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
    )
    blocks = _collect_sorted_turns(rows, "role", "text").join(
        _compute_entry_states(rows, template), "block"
    )

    def validate_turn(acc: Column, turn: Column) -> Column:
        state = template.step(acc["state"], turn["role"])
        return _validation_state(
            state, acc["valid_turns"] + (state != INVALID_STATE).cast("int")
        )

    bos_segments = array_repeat(
        _segment(lit(template.beginning), lit(False)),
        (col("block_no") == 1).cast("int"),
    )
    turn_segments = transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    validation = aggregate(
        "turns", _validation_state(col("entry_state"), lit(0)), validate_turn
    )
    return blocks.select(
        "block.conv_id",
        "block_no",
        "n_blocks",
        size("turns").alias("n_turns"),
        concat(bos_segments, flatten(turn_segments)).alias("segments"),
        inline(array(validation)),
    )


def assemble_conversations(
    blocks: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Merge the output of `format_blocks` into one training example per conversation.

    Each row has conv_id, n_turns, the full `text`, its `segments`, the `valid` and `complete` flags,
    and `first_invalid`: the 0-based index of the first out-of-order turn, or null. Only
    multi-block conversations are shuffled again.
    """
    single_block = blocks.where("n_blocks = 1")
    sorted_blocks = sort_array(collect_list(struct("block_no", "segments")))
    multi_block = (
        blocks.where("n_blocks > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            flatten(sorted_blocks["segments"]).alias("segments"),
            max_by("state", "block_no").alias("state"),
            F.sum("valid_turns").alias("valid_turns"),
        )
    )
    state = col("state")
    return multi_block.unionByName(single_block.select(multi_block.columns)).select(
        "conv_id",
        "n_turns",
        array_join("segments.text", "").alias("text"),
        "segments",
        (state != INVALID_STATE).alias("valid"),
        state.isin(*template.final).alias("complete"),
        when(state == INVALID_STATE, col("valid_turns")).alias("first_invalid"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run `format_blocks` followed by `assemble_conversations`."""
    return assemble_conversations(format_blocks(turns, template), template)


def _compute_entry_states(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each block's position in its conversation and its entry state, using only roles."""
    states = lit(template.states())

    def build_transition_map(
        steps_col: str, step_func: Callable[[Column, Column], Column]
    ) -> Column:
        exit_states = transform(
            states, lambda state: aggregate(steps_col, state, step_func)
        )
        return map_from_arrays(states, exit_states)

    def apply_transition(state: Column, transition_map: Column) -> Column:
        return transition_map[state]

    transitions = _collect_sorted_turns(rows, "role").withColumn(
        "move", build_transition_map("turns.role", template.step)
    )
    section = floor(col("block.place") / BLOCKS_PER_SECTION).alias("section")
    sorted_blocks = array_sort(
        collect_list(struct("block", "move")),
        lambda left, right: sign(left.block.place - right.block.place).cast("int"),
    )
    sections = transitions.groupBy("block.conv_id", section).agg(
        sorted_blocks.alias("blocks")
    )

    conv_window = Window.partitionBy("conv_id").orderBy("section")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = sections.withColumn(
        "move", build_transition_map("blocks.move", apply_transition)
    ).select(
        "blocks",
        zeroifnull(F.sum(size("blocks")).over(preceding_window)).alias("blocks_before"),
        F.sum(size("blocks")).over(full_window).alias("n_blocks"),
        collect_list("move").over(preceding_window).alias("earlier"),
    )
    with_entry_state = with_offsets.withColumn(
        "state", aggregate("earlier", lit(START_STATE), apply_transition)
    )
    blocks = with_entry_state.select(
        "*", posexplode("blocks.block").alias("at", "block")
    )
    return blocks.select(
        "block",
        expr("blocks_before + at + 1").alias("block_no"),
        "n_blocks",
        aggregate(
            F.slice("blocks.move", 1, col("at")), "state", apply_transition
        ).alias("entry_state"),
    )


def _collect_sorted_turns(rows: DataFrame, *fields: str) -> DataFrame:
    turns = sort_array(collect_list(struct("turn", *fields)))
    return rows.groupBy("block").agg(turns.alias("turns"))


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _validation_state(state: Column, valid_turns: Column) -> Column:
    return struct(state.alias("state"), valid_turns.alias("valid_turns"))
