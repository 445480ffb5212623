"""Convert each dialogue into a training example per participant, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import stage_and_clean_shuffle, text_or_empty
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.sequences import Sequences, position

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("turn", "speaker", "tie")
_SPAN_ACCUMULATOR_TYPE = (
    "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, a header line, the content, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    system_header: str = "system"
    named_user_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape each template marker by inserting a space after its first character, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


CHAT_ML = ChatTemplate()


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    part_turns: int = 1024,
    system_speaker: str = "system",
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant and the others as named users.

    Returns the dialogue id, ``part``, ``perspective`` (the speaker), ``n_turns``, ``text``, ``loss_spans`` and
    ``n_loss_chars``. The spans form the loss mask: end-exclusive code point ranges covering that speaker's content and
    closing markers. ``system_speaker`` always keeps the system role and gets no perspective of its own, so a dialogue
    with only system messages produces no rows.

    Dialogues longer than ``part_turns`` turns are split into parts, numbered from 0, so that no dialogue has to fit in
    one task. Every participant gets every part, with empty spans if they have no turn in it, so concatenating their
    parts in order gives the full dialogue. The text of unsplit dialogues is shuffled once.

    Turns are ordered by number, nulls last, with ties broken by speaker and content hash. Identical turns are
    deduplicated. Null text is empty, a null or blank speaker is ``unknown``, and rows with a null id form one dialogue.
    """
    speaker_name = F.trim(F.regexp_replace(text_or_empty(speaker), r"\s+", " "))
    normalized_df = turns_df.select(
        F.struct(F.col(conv_id).alias("id")).alias("dialogue"),
        F.struct(
            F.col(turn).isNull().alias("is_null"), F.col(turn).alias("number")
        ).alias("turn"),
        template.defused(
            F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        template.defused(text_or_empty(text)).alias("content"),
    )
    perspectives_df = (
        _build_perspectives(
            normalized_df.withColumn("tie", F.xxhash64("turn", "speaker", "content")),
            part_turns,
            system_speaker,
        )
        .withColumn(
            "messages",
            F.transform(
                "turns", lambda t: _render_message(t, template, system_speaker)
            ),
        )
        .withColumn("loss_spans", _loss_spans(F.col("messages")))
    )
    rendered = F.transform(
        "messages",
        lambda message: F.concat(message["head"], message["body"], F.lit("\n")),
    )
    loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return perspectives_df.select(
        F.col("dialogue.id").alias(conv_id),
        "part",
        "perspective",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        "loss_spans",
        loss_chars.alias("n_loss_chars"),
    )


def _build_perspectives(
    turns_df: DataFrame, part_turns: int, system_speaker: str
) -> DataFrame:
    """Collect each ``part``'s ``turns`` once per ``perspective``. Only oversized dialogues need their turns numbered."""
    turn_counts_df = turns_df.groupBy("dialogue").agg(F.count("*").alias("rows"))
    oversized_df = stage_and_clean_shuffle(
        turn_counts_df.filter(F.col("rows") > part_turns), "long-dialogues"
    )
    if oversized_df.isEmpty():
        return _build_unsplit_perspectives(turns_df, system_speaker)

    flagged_df = skew_join(turns_df, oversized_df, ["dialogue"])
    oversized_turns_df = stage_and_clean_shuffle(
        flagged_df.filter("rows IS NOT NULL").select(turns_df.columns).distinct(),
        "turns",
    )
    unsplit_df = _build_unsplit_perspectives(
        flagged_df.filter("rows IS NULL"), system_speaker
    )
    return unsplit_df.unionByName(
        _build_split_perspectives(oversized_turns_df, part_turns, system_speaker)
    )


def _build_unsplit_perspectives(turns_df: DataFrame, system_speaker: str) -> DataFrame:
    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)
    return _collect_turns(
        turns_df.withColumn("part", F.lit(0).cast("long"))
    ).withColumn("perspective", F.explode(participants))


def _build_split_perspectives(
    turns_df: DataFrame, part_turns: int, system_speaker: str
) -> DataFrame:
    numbered_df = Sequences(
        turns_df.drop("content"), ["dialogue"], _TURN_ORDER
    ).with_running(turns_df, place=position())
    parts_df = _collect_turns(
        numbered_df.withColumn("part", F.expr(f"(place - 1) div {part_turns}"))
    )

    participants_df = (
        turns_df.filter(F.col("speaker") != system_speaker)
        .select("dialogue", "speaker")
        .distinct()
    )
    last_parts_df = turns_df.groupBy("dialogue").agg(
        F.expr(f"(count(*) - 1) div {part_turns} AS last_part")
    )
    perspectives_df = skew_join(participants_df, last_parts_df, ["dialogue"], "inner")
    perspectives_df = perspectives_df.selectExpr(
        "dialogue", "explode(sequence(0, last_part)) AS part", "speaker AS perspective"
    )
    # A dialogue has too few parts to be detected as a hot key, so joining on it alone could send all its text to one task.
    return parts_df.join(perspectives_df.hint("merge"), ["dialogue", "part"])


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "content")))
    return turns_df.groupBy("dialogue", "part").agg(sorted_turns.alias("turns"))


def _render_message(
    turn: Column, template: ChatTemplate, system_speaker: str
) -> Column:
    """Render a turn for the row's ``perspective`` as a struct of ``head``, ``body`` and ``is_own``."""
    is_assistant = turn["speaker"] == F.col("perspective")
    header = (
        F.when(is_assistant, template.assistant_header)
        .when(turn["speaker"] == system_speaker, template.system_header)
        .otherwise(F.concat(F.lit(template.named_user_header), turn["speaker"]))
    )
    return F.struct(
        F.concat(F.lit(template.opening), header, F.lit("\n")).alias("head"),
        F.concat(turn["content"], F.lit(template.closing)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_own"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    return F.aggregate(
        messages,
        F.struct(F.lit(0), F.array()).cast(_SPAN_ACCUMULATOR_TYPE),
        accumulate_spans,
        lambda acc: acc["spans"],
    )
