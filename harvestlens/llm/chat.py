r"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is rendered as ``<turn:ROLE>TEXT</turn>`` plus a newline. In TEXT, backslashes are doubled
and one is inserted after the ``<`` of ``<turn`` and ``</turn``, so text cannot open or close a
turn. ROLE is URL-encoded, which leaves standard roles unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.llm.rows import clean_text
from harvestlens.operators.skew import apply_by_group_size, group_key, lookup_join
from harvestlens.sources.folders import materialize

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"

_OPEN = "<turn:"
_ROLE_END = ">"
_CLOSE = "</turn>\n"

# Long conversations are split into independently formatted sections of this many window budgets.
_WINDOWS_PER_SECTION = 32


@dataclass(frozen=True)
class ChatBudget:
    """Token limits for training windows.

    Attributes:
        window: Maximum tokens per window, including the system turn and history.
        history: Maximum tokens repeated from earlier turns, excluding the system turn.
        markers: Tokens that the chat template adds to each turn.
    """

    window: int = 2048
    history: int = 512
    markers: int = 4

    def __post_init__(self) -> None:
        if self.markers < 1 or not 0 <= self.history < self.window:
            raise ValueError(
                f"Need a token for the markers, and 0 <= history < window: {self}"
            )


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers so the text can be embedded in a turn."""
    return F.regexp_replace(text, r"\\|(?<=<)(?=/?turn)", r"\\$0")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, _ROLE_END, 2)[i] for i in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(_OPEN) + 1)))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count, where a token is up to four letters, three digits or one symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_conversations(
    turns: DataFrame, budget: ChatBudget = ChatBudget(), tokens: Column | None = None
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Each window starts with the conversation's leading system turn, if any, followed by as much
    history as the budget allows. Each turn is new in exactly one window, and assistant text is
    included in the loss only in that window. A turn too long for any window is placed untruncated
    in its own window, flagged ``over_budget``.

    Null text and roles are treated as empty. Turns are ordered by number (nulls last), then role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Arbitrarily long conversations are distributed across tasks.

    Args:
        tokens: Token count per row, e.g. from a real tokenizer. Defaults to an estimate.

    Returns:
        One row per window with ``conv_id``, ``first_token`` (offset of the first new turn in the
        conversation), ``text``, ``n_repeated`` (number of repeated leading turns), ``loss_spans``
        (``start`` and ``end`` code point offsets in the text), ``n_tokens`` and ``over_budget``.
    """
    token_count = estimate_tokens(clean_text("text")) if tokens is None else tokens
    turns_df = turns.select(
        "conv_id",
        "turn",
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
        (F.greatest(token_count.cast("bigint"), F.lit(0)) + budget.markers).alias(
            "tokens"
        ),
    )
    offsets_df = apply_by_group_size(
        turns_df, ["conv_id"], small=_with_prefix_sums, large=_with_prefix_sums_by_range
    )
    sections_df = _build_sections(offsets_df, budget).withColumn(
        "spans", _choose_spans(budget)
    )
    windows_df = sections_df.select(
        "conv_id", F.inline(F.transform("spans", _turns_in_span))
    )

    n_tokens = F.aggregate(
        F.col("turns.tokens"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return windows_df.withColumn("written", F.transform("turns", _format_turn)).select(
        "conv_id",
        "first_token",
        F.concat_ws("", "written.text").alias("text"),
        F.size(F.filter("turns", lambda turn: ~_is_new(turn))).alias("n_repeated"),
        _loss_spans(F.col("written")).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.window).alias("over_budget"),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _with_prefix_sums(
    rows: DataFrame,
    by: tuple[str, ...] = ("conv_id",),
    order: list[Column] | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``tokens`` as ``start`` and the group sum as ``total``."""
    window = Window.partitionBy(*by).orderBy(order or _turn_order())
    running_total = F.sum("tokens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = running_total - F.col("tokens")
    total = F.sum("tokens").over(full_window)
    return rows.withColumns({"start": start, "total": total})


def _with_prefix_sums_by_range(turns: DataFrame) -> DataFrame:
    """Compute prefix sums using range partitioning, for conversations too long for one task."""
    keyed_df = turns.withColumns(
        {"conv": group_key(["conv_id"]), "part": F.spark_partition_id()}
    )
    # Use the original partition id as the final tiebreaker so even identical rows can be split.
    partitioned_df = keyed_df.repartitionByRange("conv", *_turn_order(), "part")
    partitioned_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("conv", "part").agg(
        F.sum("tokens").alias("tokens")
    )
    prefix_sums_df = _with_prefix_sums(totals_df, ("conv",), [F.asc("part")])
    offsets_df = prefix_sums_df.select(
        "conv", "part", F.col("start").alias("part_start"), "total"
    )
    local_sums_df = _with_prefix_sums(partitioned_df, ("conv", "part")).drop("total")
    return lookup_join(local_sums_df, offsets_df, ["conv", "part"]).select(
        *turns.columns, (F.col("part_start") + F.col("start")).alias("start"), "total"
    )


def _build_sections(turns_df: DataFrame, budget: ChatBudget) -> DataFrame:
    """Group turns by the section they start in, including the history and system turn they need."""

    def get_section_id(token_offset: Column) -> Column:
        return F.floor(token_offset / (_WINDOWS_PER_SECTION * budget.window))

    start = F.col("start")
    is_system = (start == 0) & (F.col("role") == SYSTEM_ROLE)
    context_end = F.when(is_system, F.col("total")).otherwise(start + budget.history)
    turn = F.struct("start", "tokens", "role", "text")
    return (
        turns_df.withColumn(
            "section", F.explode(F.sequence(*map(get_section_id, (start, context_end))))
        )
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.min(F.when(get_section_id(start) == F.col("section"), start)).alias(
                "first_own"
            ),
            F.max(F.when(is_system, F.col("tokens")).otherwise(0)).alias(
                "system_tokens"
            ),
        )
    )


def _choose_spans(budget: ChatBudget) -> Column:
    """Greedily pack a section into windows, recording their history and new-turn start offsets."""
    system_tokens = F.col("system_tokens")

    def add_turn(spans: Column, turn: Column) -> Column:
        min_window_start = (
            turn["start"] + turn["tokens"] + system_tokens - budget.window
        )
        min_start = F.greatest(
            min_window_start, turn["start"] - budget.history, system_tokens
        )
        history_start = F.array_min(
            F.filter(F.col("turns.start"), lambda start: start >= min_start)
        )
        new_span = F.struct(
            F.greatest(F.least(history_start, turn["start"]), system_tokens).alias(
                "history"
            ),
            turn["start"].alias("new"),
        )
        fits_window = F.try_element_at(spans, F.lit(-1))["history"] >= min_window_start
        return F.when(fits_window, spans).otherwise(F.concat(spans, F.array(new_span)))

    section_turns = F.filter("turns", lambda turn: turn["start"] >= F.col("first_own"))
    empty_spans = F.array().cast("array<struct<history: bigint, new: bigint>>")
    return F.aggregate(section_turns, empty_spans, add_turn)


def _turns_in_span(span: Column, number: Column) -> Column:
    next_start = F.get("spans", number + 1)["new"]

    def is_in_window(turn: Column) -> Column:
        is_after_span = F.coalesce(turn["start"] >= next_start, F.lit(False))
        is_system = turn["start"] < F.col("system_tokens")
        return is_system | ((turn["start"] >= span["history"]) & ~is_after_span)

    return F.struct(
        span["new"].alias("first_token"), F.filter("turns", is_in_window).alias("turns")
    )


def _is_new(turn: Column) -> Column:
    return turn["start"] >= F.col("first_token")


def _format_turn(turn: Column) -> Column:
    header = F.concat(F.lit(_OPEN), F.url_encode(turn["role"]), F.lit(_ROLE_END))
    return F.struct(
        F.concat(header, escape(turn["text"]), F.lit(_CLOSE)).alias("text"),
        F.length(header).alias("head_length"),
        (_is_new(turn) & (turn["role"] == TARGET_ROLE)).alias("is_target"),
    )


def _loss_spans(formatted_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"]
        end = acc["length"] + F.length(turn["text"])
        body_span = F.struct(
            (start + turn["head_length"]).alias("start"),
            (end - len(_CLOSE)).alias("end"),
        )
        updated_spans = F.when(
            turn["is_target"], F.concat(acc["spans"], F.array(body_span))
        )
        return F.struct(
            end.alias("length"), updated_spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_value = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(formatted_turns, initial_value, add_turn)["spans"]
