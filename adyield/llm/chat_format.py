"""Chat formatting: turns with typed content parts become text for training.

A turn's parts are visited in order. Text is escaped and appended; an image, audio clip or
document leaves a placeholder, with its reference and the number of tokens that a model will
put in its place. Only an assistant's text is marked for the loss.

The output has one row per turn, in order: a conversation's text is that of its rows, one after
the other. So no task ever holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The type of a content part. Which fields are set depends on the kind; text needs only text.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_SPAN = "struct<start:int,stop:int>"
_ATTACHMENT = "struct<kind:string,ref:string,tokens:long>"
_STATE = f"struct<text:string,loss:array<{_SPAN}>,attachments:array<{_ATTACHMENT}>>"


def escaped(text: Column) -> Column:
    """The text without any control string: one backslash more between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escaped_line(text: Column) -> Column:
    """As escaped, for a text that has to stay in one line."""
    return escaped(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescaped_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(text))


class PartVisitor:
    """What each kind of part adds to its turn; the sizes say how many tokens media become."""

    def __init__(self, patch: int = 28, audio_per_second: float = 25.0, per_page: int = 800) -> None:
        self.patch, self.audio_per_second, self.per_page = patch, audio_per_second, per_page

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_per_second)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.per_page

    def text(self, state: Column, part: Column, for_loss: Column) -> Column:
        text = escaped(F.coalesce(part["text"], F.lit("")))
        # Two parts could form a control string together, so their seam may need a backslash too.
        seam = F.when(state["text"].rlike(r"<\\*\z") & text.rlike(r"\A\\*\|"), "\\").otherwise("")
        begin = F.char_length(state["text"]) + F.char_length(seam)
        span = F.struct(begin.alias("start"), (begin + F.char_length(text)).alias("stop"))
        loss = F.when(for_loss, F.concat(state["loss"], F.array(span))).otherwise(state["loss"])
        return F.struct(F.concat(state["text"], seam, text).alias("text"), loss.alias("loss"), state["attachments"].alias("attachments"))

    def attachment(self, state: Column, part: Column, tokens: Column) -> Column:
        added = F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))
        text = F.concat(state["text"], F.lit("<|"), part["kind"], F.lit("|>"))
        return F.struct(text.alias("text"), state["loss"].alias("loss"), F.concat(state["attachments"], F.array(added)).alias("attachments"))

    def visit(self, state: Column, part: Column, for_loss: Column) -> Column:
        out = F.when(part["kind"] == "image", self.attachment(state, part, self.image(part)))
        out = out.when(part["kind"] == "audio", self.attachment(state, part, self.audio(part)))
        out = out.when(part["kind"] == "document", self.attachment(state, part, self.document(part)))
        return out.otherwise(self.text(state, part, for_loss)).cast(_STATE)


def plain(text: Column) -> Column:
    """The parts of a turn that is one plain text."""
    blank = F.from_json(F.lit("{}"), PART)
    return F.array(blank.withField("kind", F.lit("text")).withField("text", text))


def formatted_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """The text of every turn, ordered by conversation and turn.

    ``turns`` has conv_id, turn, role and parts (an array of PART). A null role or text counts
    as empty, null parts as none, and a part of unknown kind as text. Media without a size have
    a null token count. Turns that repeat a number follow each other in the order of their
    formatted text; a null number comes first. Other columns are ignored.

    Columns: conv_id, turn, text, loss (spans of code points in the text that are trained on),
    attachments (kind, ref and tokens, in the order of their placeholders).
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), escaped_line(role), F.lit("\n"))
    begin = F.struct(head.alias("text"), F.array().alias("loss"), F.array().alias("attachments")).cast(_STATE)
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    whole = F.aggregate(parts, begin, lambda state, part: visitor.visit(state, part, role == "assistant"))
    out = turns.select("conv_id", "turn", F.array(whole).alias("whole")).select("conv_id", "turn", F.inline("whole"))
    out = out.withColumn("text", F.concat("text", F.lit(END + "\n")))
    return out.repartitionByRange("conv_id", "turn", "text").sortWithinPartitions("conv_id", "turn", "text")


_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from formatted turns: what a trainer would see.

    Columns: conv_id, n_turns, turns_sha256 (role and text of every turn, a line break after
    each), loss_chars and loss_sha256 (code points and digest of all trained text, unescaped),
    formatted_chars. Digests follow the order of turns, so a conversation is read by one task,
    turn by turn.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, loss, counts = (), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> dict:
            return dict(zip(names, (*current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]), strict=True))

        for batch in batches:
            done = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")), strict=True):
                if (conv_id,) != current:
                    if current:
                        done.append(row())
                    current, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, body = _TURN.fullmatch(text).groups()
                turns.update(f"{unescaped_line(role)}\n{unescaped(body)}\n".encode())
                trained = "".join(unescaped(text[s["start"] : s["stop"]]) for s in spans)
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(text)]
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([row()], schema)

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    schema = pa.schema(list(zip(("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"), kinds, strict=True)))
    dealt = formatted.select("conv_id", "turn", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "text")
    return dealt.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
