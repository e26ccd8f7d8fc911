"""Packing documents into training sequences with a grouping genetic algorithm (Falkenauer, 1996).

The pieces are dealt into pools of a bounded size. Each pool is packed by several islands, which are
groups of their own and breed packings independently. Between epochs a shuffle copies each island's best
packing to the next island. A child takes whole well-filled sequences from one parent, loses the
sequences of the other that held the same pieces, and places the displaced pieces by best fit.
"""

import bisect
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.columns import wrap_row, unwrap_row
from tallymill.llm.encoding import map_encoded
from tallymill.storage import materialize_table

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, rank int"


@dataclass(frozen=True)
class EvolutionConfig:
    """How hard to search. An island stops early once no packing of its pool could be smaller.

    Rounding costs a pool of about `pool_size` pieces less than one sequence.
    """

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 30
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each of `docs`, append `end_id`, and cut only what is longer than `capacity`.

    Returns `doc_id`, `piece` from 0, the `start` in its document, `length`, and the `ids` as
    little-endian unsigned 32-bit numbers. A null or empty text is the end id alone. Every row gives
    its own pieces, even if its id is null or repeats. No rows give no rows.
    """

    def cut(doc_ids: pa.Array, token_ids: pa.ListArray) -> pa.RecordBatch:
        sizes = token_ids.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            np.asarray(token_ids.flatten(), "<u4"), np.cumsum(sizes), end_id
        )
        counts = sizes // capacity + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        piece = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        length = np.minimum(sizes[owner] + 1 - piece * capacity, capacity)
        borders = pa.py_buffer(np.append(0, np.cumsum(length)) * ids.itemsize)
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(owner), [None, borders, pa.py_buffer(ids)]
        )
        columns = [
            doc_ids.take(owner),
            piece.astype(np.int32),
            piece * capacity,
            length,
        ]
        return pa.record_batch(
            [*columns, packed.cast(pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"],
        )

    return map_encoded(docs, tokenizer, cut, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """`pieces` with all their columns, a `sequence_id` and their `offset` in that sequence.

    Each row is placed once, repeated rows too; sequences are gapless and hold at most `capacity`. No
    pool needs more sequences than best-fit decreasing would. A `length` that is null, negative or
    above `capacity` is refused. No rows give no rows. Pools follow the partitions of `pieces`, so the
    same rows in other partitions give another packing, about as tight.
    """
    length = col("length")
    refusal = raise_error(lit(f"every piece needs a length from 0 to {capacity}"))
    checked = when(length.between(0, capacity), length).otherwise(refusal).cast("int")
    stored = materialize_table(
        wrap_row(pieces, number=monotonically_increasing_id(), length=checked), "pieces"
    )

    pool_count = max(1, math.ceil(stored.count() / evolution.pool_size))
    pooled = stored.withColumn("pool", pmod(xxhash64("number"), lit(pool_count)))
    members = sort_array(collect_list(struct("number", "length")))
    pools = pooled.groupBy("pool").agg(members["length"].alias("lengths"))
    best = _evolve(pools, capacity, evolution).select(
        "pool", posexplode("bins").alias("slot", "bin")
    )

    slot = row_number().over(Window.partitionBy("pool").orderBy("number")) - 1
    places = pooled.select("pool", "number", "length", slot.alias("slot")).join(
        best, ["pool", "slot"]
    )
    in_sequence = Window.partitionBy("pool", "bin").orderBy("slot")
    places = places.select(
        "number",
        (col("bin").cast("long") * pool_count + col("pool")).alias("sequence_id"),
        (F.sum(length).over(in_sequence) - length).alias("offset"),
    )
    placed = stored.join(places, "number")
    return unwrap_row(placed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Packed `token_pieces` as one row per `sequence_id`: its `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda ids, more: concat(ids, more)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _evolve(pools: DataFrame, capacity: int, evolution: EvolutionConfig) -> DataFrame:
    """Per pool, the `bins` of its best packing: a sequence number for each of its `lengths`."""
    packings = pools.select(
        "pool",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        "lengths",
        lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(evolution.epochs):
        if epoch:
            packings = migrate(packings, evolution.islands)
        run_epoch = _make_epoch_runner(capacity, evolution, epoch)
        packings = packings.groupBy("pool", "island").applyInArrow(
            run_epoch, _PACKING_SCHEMA
        )
    elite = packings.filter(col("rank") == 0).groupBy("pool")
    return elite.agg(min_by("bins", struct(array_max("bins"), "island")).alias("bins"))


def migrate(packings: DataFrame, islands: int) -> DataFrame:
    """`packings` with a copy of each `island`'s elite, of `rank` 0, on the next island of the ring."""
    home = col("island")
    destinations = when(col("rank") == 0, array(home, (home + 1) % islands))
    return packings.withColumn("island", explode(destinations.otherwise(array(home))))


def _make_epoch_runner(capacity: int, evolution: EvolutionConfig, epoch: int):
    def run_epoch(island: pa.Table) -> pa.Table:
        place = [island["pool"][0].as_py(), island["island"][0].as_py()]
        random = np.random.default_rng([evolution.seed, epoch, *place])
        breeder = GeneticPacker(
            island["lengths"][0].values.to_numpy(), capacity, random
        )
        parents = [bins.values.to_numpy() for bins in island["bins"] if bins.is_valid]
        survivors = breeder.breed(parents, evolution.population, evolution.children)
        rows = island.select(["pool", "island", "lengths"]).take([0] * len(survivors))
        rows = rows.append_column("bins", pa.array(survivors, pa.list_(pa.int32())))
        return rows.append_column("rank", pa.array(range(len(survivors)), pa.int32()))

    return run_epoch


class GeneticPacker:
    """Breeds packings of one pool. A packing gives each piece a bin; bins are numbered from 0."""

    # How many bins a child takes from the donor at most, and how many with room left it breaks up.
    _INJECTED = 4
    _MUTATED = 6

    def __init__(self, lengths: np.ndarray, capacity: int, random: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = random
        self._fewest = max(
            1, -(-self._lengths.sum() // capacity), (2 * self._lengths > capacity).sum()
        )

    def breed(
        self, parents: list[np.ndarray], population: int, children: int
    ) -> list[np.ndarray]:
        """The best packings, best first, after filling up the population and trying `children`."""
        ranked = {
            self._cost(bins): bins for bins in sorted(parents, key=np.ndarray.tobytes)
        }
        founders = max(0, population - len(ranked))
        for birth in range(founders + children):
            if ranked and min(ranked)[0] <= self._fewest:
                return [ranked[min(ranked)]]
            if birth < founders:
                bins = self._best_fit(
                    np.full(len(self._lengths), -1), jitter=0.2 if ranked else 0.0
                )
            else:
                costs = sorted(ranked)
                first, second, donor = self._random.integers(len(costs), size=3)
                bins = self.cross(
                    ranked[costs[min(first, second)]], ranked[costs[donor]]
                )
            ranked[self._cost(bins)] = bins
            ranked = {cost: ranked[cost] for cost in sorted(ranked)[:population]}
        return [ranked[cost] for cost in sorted(ranked)]

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """`host` with some of the fuller half of the `donor`'s bins, and a mutation."""
        donor_fill = self._fill(donor)
        host_fill = self._fill(host)
        well_filled = self._random.permutation(
            np.flatnonzero(donor_fill >= np.median(donor_fill))
        )
        injected = np.isin(
            donor, well_filled[: self._random.integers(1, self._INJECTED + 1)]
        )
        room = (self._capacity - host_fill) * self._random.random(len(host_fill))
        mutated = np.argsort(-room)[: self._random.integers(1, self._MUTATED + 1)]
        child = np.where(np.isin(host, np.append(host[injected], mutated)), -1, host)
        child[injected] = donor[injected] + len(host_fill)
        return self._best_fit(child, jitter=self._random.choice([0.0, 0.3]))

    def _best_fit(self, bins: np.ndarray, jitter: float) -> np.ndarray:
        """Put each piece of bin -1, roughly the longest first, where it leaves the least room."""
        placed = bins >= 0
        loose = np.flatnonzero(bins < 0)
        bins[placed] = np.unique(bins[placed], return_inverse=True)[1]
        rooms = self._capacity - np.bincount(
            bins[placed], self._lengths[placed]
        ).astype(np.int64)
        gaps = sorted(zip(rooms.tolist(), range(len(rooms))))
        used = len(rooms)
        blurred = self._lengths[loose] * self._random.normal(1, jitter, len(loose))
        loose = loose[np.argsort(-blurred, kind="stable")]
        for piece, length in zip(loose.tolist(), self._lengths[loose].tolist()):
            tightest = bisect.bisect_left(gaps, (length, 0))
            room, number = (
                gaps.pop(tightest) if tightest < len(gaps) else (self._capacity, used)
            )
            bins[piece], used = number, max(used, number + 1)
            bisect.insort(gaps, (room - length, number))
        return bins.astype(np.int32)

    def _fill(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self._lengths)

    def _cost(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer bins are better, and then more unevenly filled ones: those are nearer to losing one."""
        fill = self._fill(bins)
        return len(fill), -float(fill @ fill)
