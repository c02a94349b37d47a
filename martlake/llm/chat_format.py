"""Chat formatting: one training text per conversation, made with Spark expressions only.

Template, without line breaks::

    <|turn|>ROLE<|text|>TEXT<|next|>TEXT<|end|>

Turns are sorted, and neighbours of the same role become one turn whose
texts are kept apart by ``<|next|>``. The loss covers the texts of assistant turns, not the
marks around them.

**Escaping.** All marks start with ``<|``. A text or role never does so in the output:
between ``<`` and ``|``, with or without backslashes between them, one backslash is added, and
reading takes it away again. The same holds for the start of the control strings of
other chat templates (``</s>``, ``<s>``, ``[INST]``, ``[/INST]``), so a tokenizer that knows them meets none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# "<" or "[", any backslashes, and what would complete a control string
_GUARDED = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` restores it. NULL reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _GUARDED, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """conv_id, formatted text and loss_spans (start, length in characters) per conversation.

    Rows are ordered by turn, then role and text, NULL first. A NULL role or text
    reads as empty. Repeated rows are repeated turns. Rows without a conv_id form one
    conversation. Other columns are ignored.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.col("text")).alias("text"))))
    sorted_turns = conversations.groupBy("conv_id").agg(turns.alias("turns"))

    # where a new role starts, and where the next one does
    index = F.sequence(F.lit(0), F.size("turns") - 1)
    role_at = lambda i: F.get(F.col("turns"), i)["role"]
    starts = F.filter(index, lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    merged = F.transform("starts", lambda start, k: F.struct(
        role_at(start).alias("role"),
        F.transform(
            F.slice("turns", start + 1, F.coalesce(F.get(F.col("starts"), k + 1), F.size("turns")) - start),
            lambda t: t["text"]).alias("texts")))
    pieces = F.flatten(F.transform("merged", lambda m: F.concat(
        F.array(F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)).alias("piece"), F.lit(False).alias("loss"))),
        F.flatten(F.transform(m["texts"], lambda text, i: F.array(
            F.struct(F.when(i > 0, NEXT).otherwise("").alias("piece"), F.lit(False).alias("loss")),
            F.struct(text.alias("piece"), (m["role"] == learn_from).alias("loss"))))),
        F.array(F.struct(F.lit(END).alias("piece"), F.lit(False).alias("loss"))))))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["piece"])).alias("at"),
            F.when(p["loss"], F.concat(done["spans"], F.array(F.struct(
                done["at"].alias("start"), F.length(p["piece"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return (
        sorted_turns.withColumn("starts", starts).withColumn("merged", merged).withColumn("pieces", pieces)
        .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
                spans.alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that a formatted text holds, one per original turn."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b, i: i > 0)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(F.substring_index(b, TEXT, -1), r"<\|end\|>$", ""), r"<\|next\|>"),
        lambda text: F.struct(unescape(F.substring_index(b, TEXT, 1)).alias("role"), unescape(text).alias("text")))))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_digest(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds when it is read back: turn count, digests and sizes."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return (
        formatted.withColumn("read", read_turns(F.col("formatted")))
        .withColumn("learned", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id", F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("read", line), ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"))
    )
