"""Chat logs without their snapshots, rendered for training.

A client often logs a conversation again after each turn, so a log holds many prefixes of
one conversation.  Every prefix of every conversation gets a hash that follows from the
one before it by adding a hash of the next turn and its place.  A conversation whose whole
hash equals a longer conversation's prefix hash is a snapshot and goes; of equal
conversations the one with the smallest id stays.  What stays is rendered turn by turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.running import running_totals
from pagemill.sources.workspace import materialize

TURNS_A_BLOCK = 1000
MODULUS = (1 << 31) - 1
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def numbered_turns(log: DataFrame) -> DataFrame:
    """The turns of ``log`` (``conv_id``, ``turn``, ``role``, ``text``) with ``place``, their
    number from 0 in order of ``turn``.  Exact repeats of a row count once; rows without a
    conversation or turn number are not part of any conversation.  Null role and text read
    as ``user`` and as empty."""
    rows = log.where("conv_id is not null and turn is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    keyed = rows.withColumn("key", F.xxhash64("role", "text")).withColumn("one", F.lit(1).cast("long"))
    keyed = keyed.withColumn("block", F.floor(F.col("turn") / TURNS_A_BLOCK))
    return running_totals(keyed, ["conv_id"], "block", [F.col("turn"), F.col("key")], place="one").drop("one", "block")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``place``, ``prefix``): a hash of all turns up to each place.

    It has three parts, sums of independent 31-bit hashes of the turns and their places, so
    that it can be computed in blocks and never overflows."""
    parts = [F.pmod(F.xxhash64("place", "key", F.lit(i)), F.lit(MODULUS)).alias(f"h{i}") for i in range(3)]
    rows = turns.select("conv_id", "place", *parts).withColumn("block", F.floor(F.col("place") / TURNS_A_BLOCK))
    rows = running_totals(rows, ["conv_id"], "block", [F.col("place")], s0="h0", s1="h1", s2="h2")
    whole = F.struct(*[(F.col(f"s{i}") + F.col(f"h{i}")).alias(f"p{i}") for i in range(3)])
    return rows.select("conv_id", "place", whole.alias("prefix"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The ids (``conv_id``) of conversations that no other conversation continues; of equal
    ones the smallest."""
    prefixes = materialize(prefix_hashes(turns))
    ends = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "place").alias("prefix"), F.max("place").alias("last"))
    whole = ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    continued = (prefixes.join(ends.select("conv_id", "last"), "conv_id").where("place < last")
                 .select("prefix").distinct())
    return whole.join(continued, "prefix", "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``part``, ``turns``, ``text``): each conversation as one text with marks
    around every turn.  Conversations of over 1,000 turns have more parts, to be read in
    order.  A mark that stands in a turn's own role or text is broken up with a space, and a
    role is one line."""
    said = lambda column: F.regexp_replace(column, r"<\|(?=im_(start|end)\|>)", "< |")
    role = F.regexp_replace(said("role"), r"[\r\n]+", " ")
    line = F.concat(F.lit(OPEN), role, F.lit("\n"), said("text"), F.lit(CLOSE + "\n"))
    lines = turns.select("conv_id", F.floor(F.col("place") / TURNS_A_BLOCK).alias("part"), F.struct("place", line.alias("line")).alias("turn"))
    return lines.groupBy("conv_id", "part").agg(F.count("*").alias("turns"), F.array_sort(F.collect_list("turn")).alias("all")).select(
        "conv_id", "part", "turns", F.array_join(F.transform("all", lambda t: t["line"]), "").alias("text"))


def training_chats(log: DataFrame) -> DataFrame:
    """Rendered conversations of ``log`` without snapshots; columns beside ``conv_id``,
    ``turn``, ``role`` and ``text`` are ignored."""
    turns = materialize(numbered_turns(log))
    return render(turns.join(longest_conversations(turns), "conv_id", "left_semi"))
