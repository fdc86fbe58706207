"""Chat formatting: keep the longest snapshot of each logged conversation, and render it.

Clients log a conversation again after every turn, so most logs are beginnings of longer
ones. A rolling hash over the turns names every beginning; a conversation whose hash is
the beginning of another is dropped, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def turn_hashes(turns: DataFrame) -> DataFrame:
    """(id, place, total, one, two): hashes of each conversation's first ``place`` turns."""
    print_of = [F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in ("role", "text")]
    distinct = (turns.select("id", "turn", F.xxhash64(*print_of).alias("one"),
                             F.xxhash64(F.lit("second"), *print_of).alias("two"))
                .distinct())
    order = Window.partitionBy("id").orderBy("turn", "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (distinct.withColumn("place", F.row_number().over(order))
            .withColumn("total", F.count("*").over(Window.partitionBy("id")))
            .select("id", "place", "total",
                    *(F.bit_xor(F.xxhash64("place", c)).over(so_far).alias(c)
                      for c in ("one", "two"))))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(id, n_turns, n_copies) of conversations that begin no longer one."""
    beginnings = turn_hashes(turns)
    whole = (beginnings.where("place = total").groupBy("one", "two", "total")
             .agg(F.min("id").alias("id"), F.count("*").alias("n_copies")))
    inner = beginnings.where("place < total").select("one", "two").distinct()
    return (whole.join(inner, ["one", "two"], "left_anti")
            .select("id", F.col("total").alias("n_turns"), "n_copies"))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render every maximal conversation in the ChatML template.

    Returns the id, ``n_turns``, ``n_copies`` (equal conversations, this one included) and
    ``chat``. Turns follow ``turn_col``, then their content; repeated rows are one turn. A
    null role or text is rendered as empty but differs from an empty one; rows without an
    id form one conversation, which is left out; an empty table gives no rows.
    """
    named = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text")
                         ).where("id is not null")
    message = F.concat(F.lit(OPEN), F.coalesce("m.role", F.lit("")), F.lit("\n"),
                       F.coalesce("m.text", F.lit("")), F.lit(CLOSE + "\n"))
    hashes = (F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0null"))
                           for c in ("role", "text"))).alias("hash"))
    return (named.select("id", F.struct("turn", hashes, "role", "text").alias("m"))
            .join(maximal_conversations(named), "id")
            .select("id", "n_turns", "n_copies",
                    F.struct("m.turn", "m.hash", message.alias("said")).alias("message"))
            .groupBy("id", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_set("message")).alias("messages"))
            .select(F.col("id").alias(id_col), "n_turns", "n_copies",
                    F.array_join(F.col("messages")["said"], "").alias("chat")))
