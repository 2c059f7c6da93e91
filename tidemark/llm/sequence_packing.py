"""Packing documents into training sequences of several permitted lengths.

Pieces are dealt to shards of bounded size.  Within a shard the longest piece
goes first, into the fullest open sequence that still holds it (best fit).
When none does, a new sequence opens at the permitted length with the least
cost per token it can expect to hold, and at the end every sequence shrinks to
the smallest permitted length that holds its content.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table

LAYOUT = ("sequence_id long, capacity int, sequence_offset int, doc_id long, "
          "doc_offset long, length int")


@dataclass(frozen=True)
class PackingSettings:
    """Permitted lengths, and a sequence's cost in tokens.

    A sequence of length c costs ``start_cost + c + c * c / attention_span``:
    a fixed part, a linear part, and attention over all pairs of positions.
    """

    capacities: tuple[int, ...] = (256, 512, 1024, 2048, 4096)
    start_cost: int = 32
    attention_span: int = 16_384
    shard_pieces: int = 20_000

    def cost(self, capacity: int) -> float:
        return self.start_cost + capacity + capacity * capacity / self.attention_span


def pack(lengths: list[int], settings: PackingSettings) -> list[tuple[int, int, int]]:
    """Place ``lengths`` (longest first); returns (sequence, offset, capacity) for each.

    No length may exceed the largest capacity.
    """
    sizes = sorted(settings.capacities)
    cost = {c: settings.cost(c) for c in sizes}
    rooms: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    open_rooms = 0
    used: list[int] = []
    placed: list[tuple[int, int]] = []
    rest = sum(lengths)
    for length in lengths:
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_no = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: cost[c] / max(1, min(c, rest)))
            bin_no = len(used)
            used.append(0)
        placed.append((bin_no, used[bin_no]))
        used[bin_no] += length
        rest -= length
        room -= length
        if room:
            rooms[room].append(bin_no)
            open_rooms |= 1 << room
    final = [next(c for c in sizes if c >= content) for content in used]
    return [(bin_no, offset, final[bin_no]) for bin_no, offset in placed]


def _pack_shard(settings: PackingSettings):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "doc_offset"], ascending=[False, True, True])
        placed = pack(rows["length"].tolist(), settings)
        number, offset, capacity = zip(*placed)
        first = int(rows["shard"].iloc[0]) << 32
        return pd.DataFrame({"sequence_id": [first + n for n in number], "capacity": capacity,
                             "sequence_offset": offset, "doc_id": rows["doc_id"].to_numpy(),
                             "doc_offset": rows["doc_offset"].to_numpy(), "length": rows["length"].to_numpy()})

    return run


def pack_sequences(lengths: DataFrame, settings: PackingSettings | None = None) -> DataFrame:
    """Lay documents out in sequences.

    ``lengths`` has a row per document: ``doc_id`` and ``n_tokens``, the tokens
    with the end mark (null counts as 0).  A document longer than the largest
    permitted length is cut into pieces of that length and a remainder; every
    token is placed exactly once, and a row without tokens gives no piece.
    Repeated rows are placed as often as they occur.

    Returns a row per piece: ``sequence_id``, ``capacity``, ``sequence_offset``,
    ``doc_id``, ``doc_offset``, ``length``.
    """
    settings = settings or PackingSettings()
    largest = max(settings.capacities)
    base = work_path(lengths.sparkSession, "sequence_packing")
    pieces = write_table(
        lengths.filter("n_tokens > 0")
        .select("doc_id", "n_tokens", F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(largest).cast("long"))).alias("doc_offset"))
        .select("doc_id", "doc_offset",
                F.least(F.lit(largest), F.col("n_tokens") - F.col("doc_offset")).cast("int").alias("length"),
                F.monotonically_increasing_id().alias("row")), f"{base}/pieces")
    shards = 1 + pieces.count() // settings.shard_pieces
    shard = F.pmod(F.xxhash64("doc_id", "doc_offset", "row"), F.lit(shards)).alias("shard")
    return (pieces.select("doc_id", "doc_offset", "length", shard)
            .groupBy("shard").applyInPandas(_pack_shard(settings), LAYOUT))
