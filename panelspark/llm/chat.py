"""Chat formatting with one training example per assistant reply.

A conversation is expanded so that every assistant turn becomes an example of
its own: all turns before it are context, and only the reply is trained on.
A turn is written as ``<turn>role<turn>text</turn>`` and a newline.  Where a
role or text has such a mark or a backslash itself, a backslash is inserted,
and ``unescape`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, END = "<turn>", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|<(?=/?turn>|\\))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|<)\\", "$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Training examples from rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, and the trained
    characters of it as ``loss_start`` (from 0) and ``loss_chars``.  Turns after
    the last reply come as one more example with nothing to train on, so the
    examples hold every turn.  Turns are ordered by number, then role and text;
    repeated rows stay; a NULL role or text is empty and a NULL number is first.
    An example repeats its context, so output grows with the square of a
    conversation's turns, as the format asks for.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(MARK), escape(role), F.lit(MARK))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"), F.char_length(head).alias("head"),
        F.char_length(escape(text)).alias("chars"), F.concat(head, escape(text), F.lit(END)).alias("formatted")).alias("t"))
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    targets = F.filter(F.transform("turns", lambda t, i: F.struct(i.alias("at"), t.alias("t"))),
                       lambda x: (x["t"]["role"] == TRAINED_ROLE) | (x["at"] == F.size("turns") - 1))
    examples = conversations.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("target.at")), lambda t: t["formatted"]), "")
    trained = F.col("target.t.role") == TRAINED_ROLE
    return (examples.select("conv_id", "example", context.alias("context"), F.col("target.t").alias("t"), trained.alias("trained"))
            .select("conv_id", "example", F.concat("context", "t.formatted").alias("formatted"),
                    F.when(F.col("trained"), F.char_length("context") + F.col("t.head")).alias("loss_start"),
                    F.when(F.col("trained"), F.col("t.chars")).otherwise(0).alias("loss_chars")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted example."""
    def turn(x: Column) -> Column:
        parts = F.split(x, MARK)
        return F.struct(unescape(F.get(parts, 1)).alias("role"), unescape(F.get(parts, 2)).alias("text"))

    return F.transform(F.filter(F.split(formatted, END), lambda x: x != ""), turn)


def read_conversations(examples: DataFrame) -> DataFrame:
    """Conversations as their examples tell them: ``conv_id``, all ``turns``,
    the trained text ``replies`` in order, and ``formatted_chars``."""
    reply = unescape(F.substring("formatted", F.coalesce("loss_start", F.lit(0)) + 1, F.col("loss_chars")))
    return (examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"), F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
        .select("conv_id", read_turns(F.col("longest")).alias("turns"),
                F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("replies"), "formatted_chars"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read."""
    read = read_conversations(reply_examples(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
                       "formatted_chars")
