"""Conversations for training from trees of replies.

Messages name the message that they answer.  The paths from a tree's first message to its leaves
are found by self-joins that double the distance to the ancestor known for each message, so a
thread of a thousand replies takes ten joins.  Paths are ranked by score, and each chosen path is
written as one conversation with marked turns and a mask over the assistant's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.llm.columns import let
from pubweave.runtime import checkpoint_root

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Make control strings harmless: ``<|`` gets a backslash, ``<\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(turns: DataFrame, thread: str, order: str, role: str, text: str) -> DataFrame:
    """Messages of linear conversations: every turn answers the one before it.

    Returns ``tree, message, parent, role, text, score``.  Turns of equal order follow each other by
    role and text; repeated rows stay.  Null threads form one thread.
    """
    place = F.row_number().over(Window.partitionBy(thread).orderBy(order, role, text)).cast("long")
    return turns.select(
        F.col(thread).alias("tree"), place.alias("message"), F.col(role).alias("role"), F.col(text).alias("text")
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best paths of every tree, as one row per message on them.

    ``messages`` has ``tree, message, parent, role, text, score``; (tree, message) is unique.  A path's
    score is the mean of its messages' scores (null: 0); ties go to the longer path, then to the
    smaller leaf.  A parent that does not exist counts as none.  Messages on a cycle of parents belong
    to no tree and are left out.  Returns ``tree, leaf, path_rank, depth, role, text``, with depths
    from 1; an empty table gives none.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(
        F.xxhash64("tree", F.col("tree").isNull(), "message").alias("node"),
        F.xxhash64("tree", F.col("tree").isNull(), "parent").alias("to"),
        "tree", "message", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"),
    ).checkpoint()
    known = rows.select(F.col("node").alias("to"))
    edges = rows.where("parent is not null").select("node", "to").join(known, "to", "left_semi")
    state = rows.select("node", "score").join(edges, "node", "left").select(
        "node", F.col("to").alias("up"), F.lit(1).cast("long").alias("depth"), "score"
    ).checkpoint()

    jumps = []  # jumps[k]: each message's ancestor 2**k steps up
    most = rows.count()
    while (1 << len(jumps)) <= 2 * most:
        climbing = state.where("up is not null")
        if climbing.isEmpty():
            break
        jumps.append(climbing.select("node", "up"))
        above = state.select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("plus")
        )
        moved = climbing.join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("plus")).alias("score"),
        ).checkpoint()
        state = state.where("up is null").unionByName(moved)  # messages that reached the top join no more

    ended = state.where("up is null")
    leaves = ended.join(edges.select(F.col("to").alias("node")), "node", "left_anti").join(
        rows.select("node", "tree", "message"), "node"
    )
    by_score = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "message", "node")
    path = leaves.withColumn("path_rank", F.row_number().over(by_score)).where(F.col("path_rank") <= per_tree).select(
        F.col("message").alias("leaf"), "path_rank", "node"
    )
    path = path.checkpoint()
    for jump in reversed(jumps):  # every sum of different powers of two is one ancestor
        higher = path.join(jump, "node").select("leaf", "path_rank", F.col("up").alias("node")).checkpoint()
        path = path.unionByName(higher)
    depths = state.select("node", "depth")
    return path.join(depths, "node").join(rows.select("node", "tree", "role", "text"), "node").select(
        "tree", "leaf", "path_rank", "depth", "role", "text"
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """One conversation per path: ``tree, leaf, path_rank, conversation, loss_spans``.

    A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.  Control
    strings inside texts are escaped, and roles are URL-encoded, so :func:`read_turns` gets back exactly
    what went in.  ``loss_spans`` holds start (from 0) and length, in code points, of every assistant text.
    Null roles and texts count as empty.
    """
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = paths.withColumns({"__head": head, "__body": body}).withColumn(
        "__turn", F.concat("__head", "__body", F.lit(TURN_END + "\n"))
    )
    so_far = Window.partitionBy("tree", "leaf", "path_rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "__start", F.coalesce(F.sum(F.length("__turn")).over(so_far), F.lit(0)) + F.length("__head")
    )
    span = F.when(F.col("role") == "assistant", F.struct(
        F.col("__start").cast("long").alias("start"), F.length("__body").cast("long").alias("length")
    ))
    joined = turns.groupBy("tree", "leaf", "path_rank").agg(
        F.sort_array(F.collect_list(F.struct("depth", "__turn"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    return joined.select(
        "tree", "leaf", "path_rank", F.array_join(F.transform("turns", lambda t: t["__turn"]), "").alias("conversation"),
        "loss_spans",
    )


def read_turns(conversation: Column) -> Column:
    """Turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: let(
        F.instr(p, "\n"),
        lambda cut: F.struct(
            F.url_decode(F.substring(p, F.lit(len(TURN_START) + 1), cut - len(TURN_START) - 1)).alias("role"),
            unescape(F.substring(p, cut + 1, F.length(p))).alias("text"),
        ),
    ))


def masked_text(conversation: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(conversation, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    ), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read the formatted conversations back: turn count, digests of turns and of trained text, sizes."""
    turns, trained = read_turns(F.col("conversation")), masked_text(F.col("conversation"), F.col("loss_spans"))
    read = conversations.withColumns({"__turns": turns, "__loss": trained})
    written = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("__turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"), F.length("__loss").cast("long").alias("loss_chars"),
        F.sha2("__loss", 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"),
    )
