"""Turn reply trees into training conversations.

Messages point to the message they answer.  Self-joins that double the distance each
time give every message the score of its whole branch and then list the messages
from each chosen leaf up to its root, so a thread of a thousand replies takes ten
joins.  Each chosen path becomes one formatted text with a loss mask over what the
assistant said.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer chat models: this template's own marks and those of other common ones.
_CONTROL = re.compile(r"\\|<(?=\||/?s>|/?<SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.?)", re.S)
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    r"""Undo ``escape``: a doubled backslash is one, a single one was put there."""
    return _ESCAPED.sub(lambda m: "\\" if m[1] == "\\" else m[1], text)


def format_turns(turns: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the character spans to learn from."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_from:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def branch_paths(messages: DataFrame, branches: int = 1, max_doublings: int = 40) -> DataFrame:
    """leaf, root, branch_rank, branch_score, id and distance (from the leaf) of every message on
    the ``branches`` best-scored paths of each tree.

    ``messages`` has bigint id (unique) and parent (null for a root, as is a parent that
    is missing) and score; a branch's score is the mean of its messages', nulls
    counting as 0.  Ties go to the smaller leaf id.
    """
    known = messages.select(F.col("id").alias("parent"))
    nodes = messages.select("id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    linked = nodes.join(known, "parent", "left_semi")
    roots = nodes.join(known, "parent", "left_anti")
    start = linked.union(roots.select(F.lit(None).cast("long"), "id", "total"))
    jump = start.select("id", F.col("parent").alias("up"), "total", F.lit(1).alias("length"), F.coalesce("parent", "id").alias("root"))
    jumps = [saved(jump, "reply-jumps")]
    complete = jumps[0].where("up IS NULL")
    # Only messages that have not reached their root take part in the next doubling.
    while (open_ := jumps[-1].where("up IS NOT NULL")).limit(1).count():
        if len(jumps) > max_doublings:
            raise ValueError("replies form a circle")
        above = complete.union(open_).toDF("up", "next", "more", "further", "root")
        jump = open_.drop("root").join(above, "up").select(
            "id",
            F.col("next").alias("up"),
            (F.col("total") + F.col("more")).alias("total"),
            (F.col("length") + F.col("further")).alias("length"),
            "root",
        )
        jumps.append(saved(jump, "reply-jumps"))
        complete = complete.union(jumps[-1].where("up IS NULL"))

    leaves = complete.join(jumps[0].select(F.col("up").alias("id")), "id", "left_anti")
    leaves = leaves.select(F.col("id").alias("leaf"), "root", (F.col("total") / F.col("length")).alias("branch_score"))
    best = Window.partitionBy("root").orderBy(F.desc("branch_score"), "leaf")
    leaves = leaves.withColumn("branch_rank", F.row_number().over(best)).where(F.col("branch_rank") <= branches)
    paths = leaves.withColumn("id", F.col("leaf")).withColumn("distance", F.lit(0))
    for k in reversed(range(len(jumps) - 1)):
        up = jumps[k].where("up IS NOT NULL").select("id", "up")
        here = F.struct("id", "distance")
        higher = F.struct(F.col("up").alias("id"), (F.col("distance") + 2**k).alias("distance"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, higher))
        paths = paths.join(up, "id", "left").select("leaf", "root", "branch_rank", "branch_score", F.inline(both))
    return paths


def format_branches(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """root, branch_rank, branch_score, formatted and loss_mask (character spans) of the best
    branches of every reply tree.  Missing texts and roles are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                done = [format_turns([(t["role"], t["text"]) for t in turns], learn_from) for turns in part.column(3).to_pylist()]
                mask = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
                columns = [*part.columns[:3], pa.array([text for text, _ in done], pa.string()), pa.array(mask, spans_type)]
                yield pa.RecordBatch.from_arrays(columns, ["root", "branch_rank", "branch_score", "formatted", "loss_mask"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    texts = messages.select("id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text")
    turns = branch_paths(messages, branches).join(texts, "id").groupBy("root", "branch_rank", "branch_score")
    turns = turns.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "root long, branch_rank int, branch_score double, formatted string, loss_mask array<struct<start: long, end: long>>"
    return turns.mapInArrow(run, schema)


def conversations_as_replies(conversations: DataFrame) -> DataFrame:
    """Messages in which every turn of a conversation answers the one before.  Turns are
    ordered by number; repeated numbers by role and text, missing ones first."""
    rows = saved(conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("id")), "turns")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "id")
    return saved(rows.withColumn("parent", F.lag("id").over(order)).withColumn("score", F.lit(0.0)), "replies")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and return digests of what reading it back gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[m["start"] : m["end"]]) for m in mask)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learned)]
                rows.append((conv_id, len(turns), digests[0], len(learned), digests[1], len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    messages = conversations_as_replies(conversations)
    ids = messages.where("parent IS NULL").select(F.col("id").alias("root"), "conv_id")
    done = format_branches(messages).join(ids, "root").select("conv_id", "formatted", "loss_mask")
    return done.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
