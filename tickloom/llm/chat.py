"""Turn conversations into training text with a loss mask, from a declarative template.

The template is a finite-state machine over roles. Each turn moves it to another state, or to
``rejected`` if the role may not speak there, and emits that role's segments: pieces of text that
are each either under the loss or not. Everything is a built-in expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    map_from_arrays,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickloom.llm.corpus import text_or_empty

REJECTED_STATE = "rejected"
TURNS_PER_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Which roles may follow each other, how turns are marked, and what a model learns from.

    ``transitions`` maps each state, the first being the start, to the roles that may speak in it
    and the state that each leads to. A turn is written as ``open_turn``, its role, ``open_text``,
    its text and ``close_turn``. These markers and the ``reserved`` strings are control strings:
    inside a role or a text they are written as ``escape``, a number and a semicolon.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    trained_roles: Sequence[str] = ("assistant",)
    train_on_close: bool = False
    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        targets = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if unknown := {*targets, *self.final_states} - set(self.transitions):
            raise ValueError(
                f"states without an entry in transitions: {sorted(unknown)}"
            )
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "escape has to be one character, and no digit or semicolon"
            )
        for first, second in product(self.controls, repeat=2):
            overlaps = any(second.startswith(first[at:]) for at in range(1, len(first)))
            if overlaps or (first != second and first in second):
                raise ValueError(f"{first!r} and {second!r} could be confused")
            if not first or self.escape in first or first[0] in "0123456789;":
                raise ValueError(f"{first!r} could be confused with an escaped string")

    @property
    def controls(self) -> list[str]:
        """The strings that no role or text may pass on as they are."""
        return [self.open_turn, self.open_text, self.close_turn, *self.reserved]

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Each string that is replaced and its replacement, in the order of replacing."""
        return [
            (s, f"{self.escape}{n};")
            for n, s in enumerate([self.escape, *self.controls])
        ]


# An optional system turn, then the user and the assistant in turns.
DEFAULT_CHAT_TEMPLATE = ChatTemplate(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """One training example per ``conv_id``, from rows of ``turn``, ``role`` and ``text``.

    The result has the formatted ``text``, the same as ``segments`` of ``(text, loss)``, and the
    columns of ``check_turn_order``. Conversations that are out of order are formatted too, and
    flagged. An example is one value, so it has to fit in a row; ``turn_segments`` and
    ``check_turn_order`` give the same for conversations of any length.

    A null text or role is empty, and texts are kept whole. Rows without a ``conv_id`` form one
    conversation. A null ``turn`` comes last, and rows with one ``turn``, repeated rows included,
    are all kept, in order of role and text. Other columns are ignored whatever their names. An
    empty table gives an empty result.
    """
    ordered = sort_array(collect_list(struct(*_turn_sort_keys(), "segments")))
    examples = (
        with_turn_segments(turns, template)
        .groupBy(struct("conv_id").alias("conversation"))
        .agg(flatten(ordered["segments"]).alias("segments"))
    )
    verdicts = _compute_final_states(turns, template)
    return examples.join(verdicts, "conversation").select(
        "conversation.conv_id",
        array_join("segments.text", "").alias("text"),
        "segments",
        *_validation_columns(template),
    )


def with_turn_segments(
    turns: DataFrame, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """Each turn with the ``segments`` that it emits: its header, its text and its end marker."""
    is_trained = _role_or_empty().isin(*template.trained_roles)
    header = concat(
        lit(template.open_turn),
        escape_control_strings(_role_or_empty(), template),
        lit(template.open_text),
    )
    emitted = [
        (header, lit(False)),
        (escape_control_strings(text_or_empty(), template), is_trained),
        (lit(template.close_turn), is_trained & lit(template.train_on_close)),
    ]
    segments = [
        struct(text.alias("text"), loss.alias("loss")) for text, loss in emitted
    ]
    return turns.select("conv_id", "turn", "role", array(*segments).alias("segments"))


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> DataFrame:
    """Each conversation's last ``state``, and whether that ``is_valid`` and ``is_complete``."""
    return _compute_final_states(turns, template).select(
        "conversation.conv_id", *_validation_columns(template)
    )


def escape_control_strings(
    text: Column, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> Column:
    """A text in a form that holds no control string."""
    for plain, code in template.escapes:
        text = replace(text, lit(plain), lit(code))
    return text


def unescape_control_strings(
    text: Column, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> Column:
    """The text that ``escaped`` was given."""
    for plain, code in reversed(template.escapes):
        text = replace(text, lit(code), lit(plain))
    return text


def parse_turns(
    formatted: Column, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> Column:
    """Read a formatted text back into an array of ``(role, text)``."""

    def parsed(turn: Column) -> Column:
        role = substring_index(turn, template.open_text, 1)
        rest = substring_index(turn, template.open_text, -1)
        text = substring_index(rest, template.close_turn, 1)
        return struct(
            unescape_control_strings(role, template).alias("role"),
            unescape_control_strings(text, template).alias("text"),
        )

    parts = split(formatted, rf"\Q{template.open_turn}\E")
    return transform(F.filter(parts, lambda _, at: at > 0), parsed)


def _role_or_empty() -> Column:
    return coalesce("role", lit(""))


def _turn_sort_keys() -> list[Column]:
    return [
        col("turn").isNull().alias("is_last"),
        col("turn"),
        _role_or_empty().alias("role"),
    ]


def _validation_columns(template: ChatTemplate) -> list[Column]:
    state = col("state")
    is_complete = state.isin(*template.final_states)
    return [
        state,
        (state != REJECTED_STATE).alias("is_valid"),
        is_complete.alias("is_complete"),
    ]


def _compute_final_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the machine over each block of turns from every state, then chain the blocks.

    A very long conversation is thus spread over tasks, and only one map per block comes together.
    """
    states = [*template.transitions, REJECTED_STATE]

    def step(state: Column, role: Column) -> Column:
        moves = [
            when((state == source) & (role == speaker), target)
            for source, allowed in template.transitions.items()
            for speaker, target in allowed.items()
        ]
        return coalesce(*moves, lit(REJECTED_STATE))

    block = struct(col("turn").isNull(), floor(col("turn") / TURNS_PER_BLOCK))
    roles = sort_array(collect_list(struct(*_turn_sort_keys())))["role"]
    ends = transform(lit(states), lambda state: aggregate(roles, state, step))
    blocks = sort_array(collect_list(struct("block", "ends")))["ends"]

    def cross(state: Column, block_ends: Column) -> Column:
        return map_from_arrays(lit(states), block_ends)[state]

    return (
        turns.groupBy(struct("conv_id").alias("conversation"), block.alias("block"))
        .agg(ends.alias("ends"))
        .groupBy("conversation")
        .agg(aggregate(blocks, lit(states[0]), cross).alias("state"))
    )
