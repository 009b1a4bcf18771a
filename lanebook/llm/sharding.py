"""Partition documents into shards of similar byte size using fixed virtual slots and only built-in functions.

Each record's key is hashed to a slot, and a small versioned map assigns slots to shards. Rebalancing updates
the map, so only records in reassigned slots have to move. Only per-slot totals are collected to the driver.

Records with equal keys share a shard unless the key is too skewed to balance. In that case the slot is marked as
split, and its records are rehashed with their ids as a salt.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanebook.sources.storage import StoragePath

NUM_SLOTS = 4096

# Fraction by which a shard may deviate from the mean shard size before slots are moved or split.
TOLERANCE = 0.01

# Approximate number of runs (window partitions) used to number the records across all shards.
RUN_COUNT = 65_536

_NO_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards, including which slots are split."""

    version: int
    shard_count: int
    shards: list[int]
    split_slots: list[int]

    @classmethod
    def blank(cls, slot_count: int = NUM_SLOTS) -> "SlotMap":
        """Create version 0, with all slots unassigned."""
        return cls(0, 0, [_NO_SHARD] * slot_count, [])

    def virtual_slot(self) -> Column:
        """Return the slot expression for records from ``with_size_and_key_hash``."""
        slot_count = F.lit(len(self.shards))
        base_slot = F.pmod("key_hash", slot_count)
        salted_slot = F.pmod(F.xxhash64("key_hash", "doc_id"), slot_count)
        return (
            F.when(base_slot.isin(self.split_slots), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self) -> Column:
        """Return the shard expression for records from ``with_size_and_key_hash``."""
        return F.get(
            F.from_json(F.lit(json.dumps(self.shards)), "array<int>"),
            self.virtual_slot(),
        )


class SlotMapStore:
    """Stores each version of a slot map as a numbered JSON file in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = StoragePath(spark, path)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load a saved version, by default the latest. Returns ``None`` if nothing has been saved yet."""
        filename = (
            self.folder.last_name("*.json")
            if version is None
            else f"{version:012d}.json"
        )
        return (
            SlotMap(**json.loads((self.folder / filename).read_text()))
            if filename
            else None
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Raises ``FileExistsError`` if another job has saved it first."""
        (self.folder / f"{slot_map.version:012d}.json").create_text(
            json.dumps(asdict(slot_map))
        )


def with_size_and_key_hash(documents: DataFrame, key: str = "text") -> DataFrame:
    """Add or replace ``size`` (the text's UTF-8 byte length plus 1) and ``key_hash``. A null text has size 1."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return documents.withColumns({"size": size, "key_hash": F.xxhash64(key)})


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    shard_count: int,
    slot_count: int = NUM_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Rebalance the store's latest map into ``shard_count`` shards of similar byte size, and save it if it changed.

    ``slot_count`` applies only to a new store and is fixed afterwards. Empty slots are also assigned to shards, so a
    map built from an empty table is usable. A single record larger than the mean shard size overloads its shard.
    """
    current = store.load() or SlotMap.blank(slot_count)
    if not 0 < shard_count <= len(current.shards):
        raise ValueError(
            f"the number of shards must be from 1 to {len(current.shards)}"
        )
    updated = replace(current, shard_count=shard_count)
    while True:
        sizes, splittable_slots = _compute_slot_stats(records, updated)
        tolerance_bytes = tolerance * sum(sizes) / shard_count
        updated = replace(
            updated,
            shards=_rebalance_slots(
                current.shards, sizes, shard_count, tolerance_bytes
            ),
        )
        loads = _compute_shard_loads(updated.shards, sizes, shard_count)
        overloaded_shards = {
            shard
            for shard, load in enumerate(loads)
            if load > sum(sizes) / shard_count + tolerance_bytes
        }
        skewed_slots = {
            slot
            for slot in splittable_slots
            if updated.shards[slot] in overloaded_shards
            and sizes[slot] > tolerance_bytes
        }
        if skewed_slots <= set(updated.split_slots):
            break
        updated = replace(
            updated, split_slots=sorted(skewed_slots.union(updated.split_slots))
        )
    if updated != current:
        updated = replace(updated, version=current.version + 1)
        store.save(updated)
    return updated


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard`` without a shuffle. Null keys and ids hash like any other value."""
    return records.withColumns(
        {"virtual_slot": slot_map.virtual_slot(), "shard": slot_map.shard()}
    )


def find_reassigned_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with their ``old_shard`` and ``shard``."""
    assigned = assign_shards(records, new_map).withColumn("old_shard", old_map.shard())
    return assigned.filter(F.col("shard") != F.col("old_shard"))


def shard_layout(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each input row as a ``record`` struct, with its ``virtual_slot``, ``shard`` and ``position`` in that shard.

    Positions are consecutive from 0 in a deterministic pseudo-random order, and duplicate rows get distinct positions.
    Each shard is numbered in many runs, offset by cumulative row counts, so no task sorts a whole shard. ``records`` is
    read twice; pass a narrow materialized table if the texts are not needed.
    """
    sort_key = F.xxhash64("doc_id", "key_hash")
    assigned = records.select(
        F.struct("*").alias("record"),
        slot_map.virtual_slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
        F.pmod(sort_key, F.lit(max(1, RUN_COUNT // slot_map.shard_count))).alias("run"),
        sort_key.alias("order"),
    )
    run_counts = assigned.groupBy("shard", "run").count()
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    rank = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("order", F.col("record")["doc_id"])
    )
    run_offsets = F.broadcast(
        run_counts.select("shard", "run", run_offset.alias("start"))
    )
    ranked = assigned.withColumn("rank", rank).join(run_offsets, ["shard", "run"])
    return ranked.select(
        "record",
        "virtual_slot",
        "shard",
        (F.col("start") + F.col("rank") - 1).alias("position"),
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the records to a new directory as Parquet, with evenly sized files in each ``shard=<n>`` partition."""
    assign_shards(records, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_slot_stats(
    records: DataFrame, slot_map: SlotMap
) -> tuple[list[int], list[int]]:
    """Return the byte size of each slot and the slots that contain more than one record."""
    totals = (
        records.groupBy(slot_map.virtual_slot())
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    sizes = [0] * len(slot_map.shards)
    for slot, size, _ in totals:
        sizes[slot] = size
    return sizes, [slot for slot, _, row_count in totals if row_count > 1]


def _compute_shard_loads(
    shards: list[int], sizes: list[int], shard_count: int
) -> list[int]:
    loads = [0] * shard_count
    for shard, size in zip(shards, sizes):
        if 0 <= shard < shard_count:
            loads[shard] += size
    return loads


def _rebalance_slots(
    current_shards: list[int],
    sizes: list[int],
    shard_count: int,
    tolerance_bytes: float,
) -> list[int]:
    """Place unassigned slots on the least-loaded shards, largest first, then move slots to even out the load."""
    shards = list(current_shards)
    load_heap = sorted(
        (load, shard)
        for shard, load in enumerate(_compute_shard_loads(shards, sizes, shard_count))
    )
    unassigned_slots = [
        slot for slot, shard in enumerate(shards) if not 0 <= shard < shard_count
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        load, shard = load_heap[0]
        shards[slot] = shard if sizes[slot] else slot % shard_count
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))

    loads = _compute_shard_loads(shards, sizes, shard_count)
    source_shards = set(range(shard_count))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), min(
            range(shard_count), key=loads.__getitem__
        )
        imbalance = loads[source] - loads[target]
        if imbalance <= tolerance_bytes:
            break
        movable_slots = [
            slot
            for slot, shard in enumerate(shards)
            if shard == source and 0 < sizes[slot] < imbalance
        ]
        if not movable_slots:
            source_shards.remove(source)
            continue
        bytes_to_move = min(
            imbalance / 2, abs(loads[source] - sum(loads) / shard_count)
        )
        slot = min(movable_slots, key=lambda slot: abs(sizes[slot] - bytes_to_move))
        shards[slot] = target
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    return shards
