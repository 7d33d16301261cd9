"""Chat formatting: reply trees become conversations.

Messages point to the message that they answer. Self-joins that double their reach with each round find
how every message descends from its root, and rank the branches of a tree by the mean score of their
messages. The messages on each chosen branch are then joined up and written in one chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.staging import staged

START, END = "<|im_start|>", "<|im_end|>"
TURN = r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Write ``<|`` as ``<\\|``, and one more backslash where there are some already, so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def branch_messages(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """List the messages on each branch of the reply trees, from the root down.

    ``messages`` has ``message_id``, ``parent_id`` and ``score``; a branch ends at a message without
    replies. With ``branches``, only the best so many of each tree stay. Returns ``leaf``, ``rank`` (1 is
    best), ``message_id`` and ``up`` (steps above the leaf). A parent that doesn't exist counts as none;
    messages that answer each other in a circle have no root and are left out.
    """
    ids = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    known = messages.join(ids, "parent_id", "left")
    jumps = [staged(known.select(
        F.col("message_id").alias("node"), F.when(F.col("known"), F.col("parent_id")).alias("above"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("steps")), "reply-jumps")]
    open_nodes = None
    while True:
        last = jumps[-1]
        still = last.where("above is not null").count()
        if still in (0, open_nodes):
            break
        open_nodes = still
        upper = last.select(F.col("node").alias("above"), F.col("above").alias("higher"), F.col("total").alias("more"), F.col("steps").alias("further"))
        farther = last.where("above is not null").join(upper, "above").select(
            "node", F.col("higher").alias("above"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps"))
        jumps.append(staged(farther.union(last.where("above is null")), "reply-jumps"))

    # Every branch meets its root within the reach of the last round.
    reached = jumps[-1].where("above is null").select("node", (F.col("total") / F.col("steps")).alias("score"), F.col("steps").alias("depth"))
    answered = jumps[0].where("above is not null").select(F.col("above").alias("node")).distinct()
    leaves = reached.join(answered, "node", "left_anti")
    path = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up"), "score")
    if branches is not None:
        roots = _expand(path.drop("score"), jumps).join(jumps[0].where("above is null").select("node"), "node", "left_semi")
        ranked = roots.select("leaf", F.col("node").alias("root")).join(path.select("leaf", "score"), "leaf")
        best = F.sort_array(F.collect_list(F.struct(-F.col("score"), "leaf")))
        top = ranked.groupBy("root").agg(F.slice(best, 1, branches).alias("top")).select(F.posexplode("top").alias("rank", "branch"))
        path = staged(top.select(F.col("branch.leaf").alias("leaf"), F.col("branch.leaf").alias("node"), F.lit(0).alias("up"), (F.col("rank") + 1).alias("rank")), "chosen-branches")
    else:
        path = path.select("leaf", "node", "up", F.lit(1).alias("rank"))
    ranks = path.select("leaf", "rank")
    return _expand(path.drop("rank"), jumps).join(ranks, "leaf").select("leaf", "rank", F.col("node").alias("message_id"), "up")


def _expand(path: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Add the ancestors of each node on ``path`` (``leaf``, ``node``, ``up``), twice as far in each round."""
    for i, jump in enumerate(jumps):
        higher = path.join(jump.where("above is not null").select("node", "above"), "node")
        farther = higher.select("leaf", F.col("above").alias("node"), (F.col("up") + 2**i).alias("up"))
        # Written, because the next round reads all earlier ones.
        path = path.unionByName(staged(farther, "branch-messages"))
    return path


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Write each chosen branch of the reply trees as one conversation.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; null roles and texts
    are empty. Returns ``leaf``, ``rank``, ``formatted`` and ``loss_spans``: where a model learns, in code
    points of ``formatted``, one span for the text of each assistant turn.
    """
    parts = branch_messages(messages, branches).join(
        messages.select("message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")), "message_id")
    header = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|br|>")), F.lit("\n"))
    turns = parts.select("leaf", "rank", F.struct(
        (-F.col("up")).alias("at"), header.alias("header"), escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learn")).alias("turn"))
    grouped = turns.groupBy("leaf", "rank").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    closing = f"{END}\n"
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def walk(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(closing)).alias("at"), F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit(closing))), "")
    return grouped.select("leaf", "rank", text.alias("formatted"), F.aggregate("turns", begin, walk, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its turns: ``role`` and ``text``."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(
        unescape(F.replace(t["role"], F.lit("<|br|>"), F.lit("\n"))).alias("role"), unescape(t["text"]).alias("text")))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Read ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as trees with one branch.

    Each row answers the one before it by turn; rows with the same turn follow each other by role and text.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    key = lambda place: F.struct("conv_id", place.alias("place"))
    return placed.select(key(F.col("place")).alias("message_id"), F.when(F.col("place") > 1, key(F.col("place") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read its turns and its loss mask back from the output."""
    formatted = format_branches(staged(linear_messages(conversations), "messages"))
    read = formatted.select(F.col("leaf.conv_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), "loss_spans")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
