"""Place documents on shards through a permutation-filled lookup table.

Each shard prefers the table's slots in an order of its own. The shards take
turns, each claiming the first slot it prefers among those left, until the table
is full. A document's hash names a slot and the slot names the shard. Shards get
equal shares, and when one is added or removed few documents move between the
others.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_table(shards: Sequence[str], slots: int) -> list[int]:
    """The shard number of each slot. `slots` is a prime, well above the number
    of shards, so every preference order visits every slot."""
    if slots < len(shards) or not shards or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime not below the number of shards, and there must be shards")
    digests = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "little") for name in shards]
    at = [d % slots for d in digests]
    step = [(d >> 64) % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    left = slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str] | int = 64, slots: int = 65537,
                  id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """`docs` with the number of each document's shard in `shard_col`, which
    replaces a column of that name.

    Placement depends on the id alone, so repeated ids share a shard; documents
    with a null id are placed by their text. The broadcast table has `slots`
    rows, whatever the size of `docs`.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else list(shards)
    slot, place = (next(c + "_" * k for k in range(len(docs.columns) + 1) if c + "_" * k not in docs.columns)
                   for c in ("table_slot", "table_shard"))
    # The table travels as one literal, so Spark builds it without Python workers.
    filled = F.split(F.lit(",".join(map(str, fill_table(names, slots)))), ",")
    table = docs.sparkSession.range(1).select(F.posexplode(filled).alias(slot, place)).withColumn(place, F.col(place).cast("int"))
    key = F.xxhash64(id_col, F.when(F.col(id_col).isNull(), F.col(text_col)))
    placed = docs.join(F.broadcast(table), F.pmod(key, F.lit(slots)) == F.col(slot))
    return placed.drop(slot).withColumn(shard_col, F.col(place)).drop(place)
