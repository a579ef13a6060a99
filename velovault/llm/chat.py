"""Conversations rebuilt from event logs and rendered as training text.

A log holds messages and what happened to them later: streamed pieces, edits and
regenerated answers. Each conversation's events are put in order and folded, and
the messages that remain are written out with marks around every turn. Control
strings inside texts are escaped, so that the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, BREAK, END = "### ", ": ", " </turn>\n"
_MESSAGE = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Put a backslash before each character that could begin or end a mark."""
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#<:])", "$1")


def rebuilt(events: DataFrame, id_col: str = "conv_id", order_col: str = "seq") -> DataFrame:
    """``id``, ``messages``: the messages (role, text) that remain of each conversation.

    ``events`` also holds ``event``, ``role`` and ``text``. A ``message`` adds one. A
    ``delta`` extends the last message if it has the same role, and otherwise begins
    one. An ``edit`` replaces the text of the last message of its role, and a
    ``regenerate`` also drops all that came after that message; if there is none,
    both add one. Other events, nulls among them, count as messages.

    Events of equal order are taken by role and text, nulls first; null roles and
    texts count as empty. Repeated rows are events of their own. A conversation is
    one row of the result, and its messages have to fit one.
    """
    in_order = Window.partitionBy("id").orderBy("at", "role", "text", "event")
    log = events.select(
        F.col(id_col).alias("id"),
        F.col(order_col).alias("at"),
        *[F.coalesce(name, F.lit(empty)).alias(name) for name, empty in (("role", ""), ("text", ""), ("event", "message"))],
    ).select("*", F.row_number().over(in_order).alias("place"), F.lag(F.struct("role", "event")).over(in_order).alias("last"))
    # What a stream adds is joined once, not piece by piece. An edited message need not be the last one,
    # so that only the fold can tell what a delta after an edit extends.
    extends = (F.col("event") == "delta") & (F.col("last.role") == F.col("role")) & (F.col("last.event") != "edit")
    step = F.count_if(~F.coalesce(extends, F.lit(False))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
    steps = log.withColumn("step", step).groupBy("id", "step").agg(
        F.min("role").alias("role"),
        F.array_join(F.transform(pieces, lambda x: x["text"]), "").alias("text"),
        F.min_by("event", "place").alias("event"),
    )
    ordered = steps.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("step", "role", "text", "event"))).alias("events"))

    def fold(kept: Column, e: Column) -> Column:
        new = F.struct(e["role"].alias("role"), e["text"].alias("text"))
        last = F.try_element_at(kept, F.lit(-1))
        longer = F.struct(e["role"].alias("role"), F.concat(last["text"], e["text"]).alias("text"))
        numbered = F.transform(kept, lambda m, i: F.when(m["role"] == e["role"], i + 1).otherwise(0))
        at = F.coalesce(F.array_max(numbered), F.lit(0))
        before = F.slice(kept, F.lit(1), F.greatest(at - 1, F.lit(0)))
        after = F.slice(kept, at + 1, F.size(kept))
        return (
            F.when((e["event"] == "delta") & (last["role"] == e["role"]),
                   F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(longer)))
            .when((e["event"] == "edit") & (at > 0), F.concat(before, F.array(new), after))
            .when((e["event"] == "regenerate") & (at > 0), F.concat(before, F.array(new)))
            .otherwise(F.concat(kept, F.array(new)))
        )

    plain = F.transform("events", lambda e: F.struct(e["role"].alias("role"), e["text"].alias("text")))
    folded = F.aggregate("events", F.array().cast(_MESSAGE), fold)
    # Without edits and regenerated answers every step is a message already.
    changes = F.exists("events", lambda e: e["event"].isin("edit", "regenerate"))
    return ordered.select("id", F.when(changes, folded).otherwise(plain).alias("messages"))


def rendered(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``id``, ``formatted``, ``loss_spans``: each conversation as one text.

    ``loss_spans`` lists where the texts of ``learned_role`` stand, as ``start`` (from
    0) and ``length`` in characters; marks and all other turns carry no loss.
    """
    turns = F.transform(
        "messages",
        lambda m: F.struct(
            F.concat(F.lit(HEAD), escape(m["role"]), F.lit(BREAK)).alias("head"),
            escape(m["text"]).alias("text"),
            (m["role"] == learned_role).alias("learned"),
        ),
    )
    size = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["text"]) + len(END))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    starts = F.aggregate(
        size,
        state,
        lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["all"], s["at"]).alias("all")),
        lambda s: s["all"],
    )
    spans = F.transform(
        F.filter(F.arrays_zip("turns", F.col("starts").alias("starts")), lambda z: z["turns"]["learned"]),
        lambda z: F.struct(
            (z["starts"] + F.length(z["turns"]["head"])).alias("start"), F.length(z["turns"]["text"]).alias("length")
        ),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    laid = conversations.select("id", turns.alias("turns")).withColumn("starts", starts)
    return laid.select("id", text.alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The messages (role, text) of a rendered conversation."""
    parts = F.split(formatted, END, -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(len(HEAD) + 1)), BREAK, 1)).alias("role"),
            unescape(F.substr(t, F.locate(BREAK, t) + len(BREAK))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
