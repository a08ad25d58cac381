"""Chat logs that saved every state of a conversation, reduced to the last one and rendered.

A rolling hash over the turns names every beginning of a conversation. A conversation whose
whole hash names a beginning of a longer one is an earlier snapshot of it and goes; of equal
ones the smallest id stays. Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text of one turn; ``{role}`` and ``{text}`` are filled in.
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def format_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each conversation that none other continues.

    ``turns`` has conv_id, turn, role and text. Turns go by number, then role and text;
    repeated rows count once. A null role or text counts as empty, a null number comes first,
    and rows without a conversation id are left out.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    whole = (
        turns.where("conv_id is not null")
        .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), empty("role").alias("role"), empty("text").alias("text")))).alias("turns"))
    )
    # Each turn is hashed with its place, twice over; what XOR makes of the turns so far names that beginning by 128 bits.
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = (
        whole.select("conv_id", F.size("turns").alias("size"), F.posexplode("turns").alias("at", "t"))
        .select("conv_id", "size", (F.col("at") + 1).alias("n"), *(F.xxhash64(F.lit(i), "at", "t.role", "t.text").alias(f"turn_{i}") for i in (0, 1)))
        .select("conv_id", "size", "n", *(F.bit_xor(f"turn_{i}").over(so_far).alias(f"hash_{i}") for i in (0, 1)))
    )
    beginning = ["n", "hash_0", "hash_1"]
    last = rolling.where("n = size").groupBy(beginning).agg(F.min("conv_id").alias("conv_id"))
    kept = last.join(rolling.where("n < size").select(beginning).distinct(), beginning, "left_anti").select("conv_id")
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    render = F.transform("turns", lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after)))
    return whole.join(kept, "conv_id").select("conv_id", F.size("turns").alias("n_turns"), F.array_join(render, "").alias("text"))
