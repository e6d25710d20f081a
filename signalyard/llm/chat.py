"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import (
    aggregate,
    bind,
    extend,
    extend_without_pushdown,
    quote,
    select,
)
from signalyard.functions.text import replace, regex_replace
from signalyard.llm.frames import join_lookup, materialize_for_join
from signalyard.operators.ordered import max_before, sum_before, with_running_aggregates

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format such as ``<s><|role|>user<|text|>Hi<|more|>Anyone there?<|end|></s>``.

    ``joiner`` separates turns that were merged into one message, which keeps merging lossless. ``reserved`` tokens
    are never emitted but have a special meaning to the model, so they are escaped like the others.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    joiner: str = "<|more|>"
    message_end: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        non_leading_chars = {char for control in controls for char in control[1:]}
        for control in controls:
            if (
                control[0] in non_leading_chars
                or sum(other.startswith(control) for other in controls) > 1
            ):
                raise ValueError(
                    f"{control!r} could overlap another control string, or itself"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.text,
            self.joiner,
            self.message_end,
            self.end,
            *self.reserved,
        )

    def escaped(self, text: str) -> str:
        """Return SQL that doubles backslashes and inserts one after the first character of each control token."""
        doubled = replace(text, _ESCAPE, 2 * _ESCAPE)
        return reduce(
            lambda sql, token: replace(sql, token, token[0] + _ESCAPE + token[1:]),
            self.controls,
            doubled,
        )

    def unescaped(self, text: str) -> str:
        return regex_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as one training text per conversation, of any length.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``. Each span holds the zero-based ``start`` and the ``length``,
    in code points, of an escaped text from ``loss_role``. Consecutive turns with the same role are merged into one
    message. ``part_turns`` only affects how the work is distributed; see :func:`format_in_parts`.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    short_df, long_df = (
        _render_parts(df, template, loss_role)
        for df in _split_into_parts(turns, part_turns)
    )
    part_offset = "int(sum(length(formatted)) OVER (PARTITION BY conv_id ORDER BY part) - length(formatted))"
    shifted_spans = "transform(loss_spans, span -> named_struct('start', span.start + before, 'length', span.length))"
    shifted_df = extend(
        extend(
            extend_without_pushdown(long_df, formatted="formatted"), before=part_offset
        ),
        loss_spans=shifted_spans,
    )
    parts_df = aggregate(
        shifted_df,
        ["conv_id"],
        parts="sort_array(collect_list(struct(part, formatted, loss_spans)))",
    )
    concat_exprs = {
        "formatted": "array_join(parts.formatted, '')",
        "loss_spans": "flatten(parts.loss_spans)",
    }
    return short_df.drop("part").unionByName(
        select(parts_df, "conv_id", **concat_exprs)
    )


def format_in_parts(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Format like :func:`format_conversations`, but split every ``part_turns`` turns to bound what a task collects.

    Each row has a zero-based ``part`` index, and its spans are relative to the start of that part. Use this for
    conversations that are too long for a single row.
    """
    short_df, long_df = (
        _render_parts(df, template, loss_role)
        for df in _split_into_parts(turns, part_turns)
    )
    return short_df.unionByName(long_df)


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Invert :func:`format_conversations`: add ``turns`` (``role`` and ``text``) and the spans' ``loss_text``."""
    segments = _split("formatted", template.role)
    messages = f"filter({segments}, (piece, i) -> i > 0)"
    role = template.unescaped(f"substring_index(message, {quote(template.text)}, 1)")
    body = f"substring_index(substring_index(message, {quote(template.message_end)}, 1), {quote(template.text)}, -1)"
    turn = f"named_struct('role', {role}, 'text', {template.unescaped('written')})"
    # UTF-32 is fixed-width, so spans can be sliced by byte offset. The decoder strips one leading byte order mark.
    span_text = "decode(concat(X'0000FEFF', substr(wide, 4 * span.start + 1, 4 * span.length)), 'UTF-32')"
    joined_spans = f"array_join(transform(loss_spans, span -> {template.unescaped(span_text)}), '')"
    turns = f"flatten(transform({messages}, message -> transform({_split(body, template.joiner)}, written -> {turn})))"
    loss_text = bind("encode(formatted, 'UTF-32')", "wide", joined_spans)
    return formatted.withColumns(
        {"turns": F.expr(turns), "loss_text": F.expr(loss_text)}
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and return counts and checksums to reconcile against its source."""
    parsed_df = parse_conversations(
        extend_without_pushdown(formatted, formatted="formatted"), template
    )
    return select(
        parsed_df,
        "conv_id",
        n_turns="bigint(size(turns))",
        turns_sha256=r"sha2(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), ''), 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="bigint(length(formatted))",
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Assign each turn a ``part`` and return short and long conversations separately. Only long ones need ranking.

    ``is_last`` flags the rows of the final part. On the first row of a part, ``role_before`` is the previous role.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    normalized_df = select(
        turns,
        "conv_id",
        "turn",
        role="nvl(string(role), '')",
        text="nvl(string(text), '')",
    )
    counts_df = aggregate(
        normalized_df, ["conv_id"], n_parts=f"ceil(count(*) / {part_turns})"
    )
    joined_df = join_lookup(
        normalized_df,
        materialize_for_join(counts_df.where("n_parts > 1")),
        conv_id=F.col("conv_id"),
    )
    short_df = extend(
        joined_df.where("n_parts IS NULL"),
        part="0L",
        is_last="true",
        role_before="string(NULL)",
    )

    aggs = {
        "rank": sum_before("1"),
        "previous": max_before("struct(turn IS NULL, turn, role)"),
    }
    ranked_df = with_running_aggregates(
        joined_df.where("n_parts IS NOT NULL"),
        ["conv_id"],
        ["turn", "role", "text"],
        **aggs,
    )
    part = f"nvl(rank, 0) DIV {part_turns}"
    role_before = f"IF(rank % {part_turns} = 0, previous.role, NULL)"
    return short_df, extend(
        ranked_df, part=part, is_last=f"{part} = n_parts - 1", role_before=role_before
    )


def _render_parts(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    """Render each part. A message emits every delimiter before its first text, so it can continue across parts."""
    sorted_turns = (
        "sort_array(collect_list(struct(turn IS NULL AS unnumbered, turn, role, text)))"
    )
    grouped_df = aggregate(
        turns,
        ["conv_id", "part", "is_last"],
        turns=sorted_turns,
        role_before="max(role_before)",
    )

    message_starts = "filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role != turns[i - 1].role)"
    message_turns = (
        "slice(turns, opener + 1, nvl(get(openers, m + 1), size(turns)) - opener)"
    )
    role = "turns[opener].role"
    delimiter = f"IF(m = 0 AND part = 0, {quote(template.begin)}, {quote(template.message_end)})"
    header = f"concat({delimiter}, {quote(template.role)}, {template.escaped(role)}, {quote(template.text)})"
    message = f"""named_struct(
        'trained', {role} = {quote(loss_role)},
        'head', IF(m = 0 AND {role} = role_before, {quote(template.joiner)}, {header}),
        'texts', transform({message_turns}, turn -> {template.escaped("turn.text")}))"""
    merged_df = extend_without_pushdown(
        grouped_df,
        messages=bind(
            message_starts, "openers", f"transform(openers, (opener, m) -> {message})"
        ),
    )

    body = f"array_join(transform(messages, m -> concat(m.head, array_join(m.texts, {quote(template.joiner)}))), '')"
    formatted = (
        f"concat({body}, IF(is_last, {quote(template.message_end + template.end)}, ''))"
    )
    return select(
        merged_df,
        "conv_id",
        "part",
        formatted=formatted,
        loss_spans=_loss_spans_sql(template),
    )


def _loss_spans_sql(template: ChatTemplate) -> str:
    """Return SQL that derives loss spans from ``messages`` by accumulating each text's prefix length and own length."""
    segments = f"""flatten(transform(messages, m -> transform(m.texts, (text, i) -> named_struct(
        'trained', m.trained, 'before', IF(i = 0, length(m.head), {len(template.joiner)}), 'length', length(text)))))"""
    empty_spans = "CAST(array() AS ARRAY<STRUCT<start: INT, length: INT>>)"
    span = "named_struct('start', walk.position + text.before, 'length', text.length)"
    return f"""aggregate({segments}, named_struct('position', 0, 'spans', {empty_spans}),
        (walk, text) -> named_struct(
            'position', walk.position + text.before + text.length,
            'spans', IF(text.trained, array_append(walk.spans, {span}), walk.spans)),
        walk -> walk.spans)"""


def _split(text: str, separator: str) -> str:
    return f"split({text}, {quote(re.escape(separator))})"
