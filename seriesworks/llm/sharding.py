"""Place rows in shards through a lookup table that changes little when shards come or go.

Every shard prefers the slots of a prime-sized table in an order of its own. The shards take turns
claiming their next free slot until the table is full, so all get the same number of slots within
one. A row's key hashes to a slot; the table has a fixed size and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above a hundred slots for each of several hundred shards.
SLOTS = 65537


def _seeds(name: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's order of preference."""
    import hashlib
    digest = hashlib.sha256(name.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names")
    if len(shards) > slots or slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards")
    owner = [-1] * slots
    places, steps = map(list, zip(*(_seeds(name, slots) for name in shards)))
    left = slots
    while left:
        for shard in range(min(len(shards), left)):
            while owner[places[shard]] >= 0:
                places[shard] = (places[shard] + steps[shard]) % slots
            owner[places[shard]] = shard
            left -= 1
    return owner


def place_in_shards(rows: DataFrame, shards: list[str], key_columns: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the ``slot`` and the name of the ``shard`` that their key belongs to.

    Rows with equal keys share a shard, null keys included. Columns named ``slot`` or ``shard`` are
    replaced.
    """
    owners = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)], "slot int, shard string")
    keyed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(*key_columns), F.lit(slots)).cast("int"))
    # The table has ``slots`` rows whatever the data.
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in keyed.columns if c != "slot"], "slot", "shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its place among 64 shards."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return place_in_shards(documents, [f"shard-{i:03d}" for i in range(64)], ["doc_id"])
