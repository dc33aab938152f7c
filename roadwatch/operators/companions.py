"""Vehicles that stop where watched ones do, at about the same time.

At a busy checkpoint nearly every vehicle meets every watched one, so the
meetings grow with the square of the traffic, while few pairs meet at a second
checkpoint.  Meetings are therefore never shuffled.  Stops are dealt out so that
all meetings of a pair lie in one task, which goes through them vehicle by
vehicle and returns only the pairs that travel together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each task has one of WATCHED_PARTS shares of the watched plates' stops and one of
# OTHER_PARTS shares of all stops.  Fixed, so that copied rows grow only with the stops.
WATCHED_PARTS = 2
OTHER_PARTS = 48
# Meetings looked at together.
MEETINGS = 4_000_000

_RESULT = "car string, companion string, checkpoints long, meetings long, first_time long, last_time long"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class _Watched:
    """Stops of watched plates, found by checkpoint and time."""

    def __init__(self, stops: pa.Table) -> None:
        cars = stops["car"].combine_chunks().dictionary_encode()
        card, at = stops["card"].to_numpy(), stops["time"].to_numpy()
        self.cards, self.times = np.unique(card), np.unique(at)
        place = self._places(np.searchsorted(self.cards, card), np.searchsorted(self.times, at))
        order = np.argsort(place)
        self.place, self.at = place[order], at[order]
        self.plates, self.plate = cars.dictionary, cars.indices.to_numpy()[order]

    def _places(self, card: np.ndarray, time: np.ndarray) -> np.ndarray:
        return card * (len(self.times) + 1) + time

    def between(self, card: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each card and span of time: the first stop in it, and how many there are."""
        number = np.minimum(np.searchsorted(self.cards, card), len(self.cards) - 1)
        first = np.searchsorted(self.place, self._places(number, np.searchsorted(self.times, low)))
        end = np.searchsorted(self.place, self._places(number, np.searchsorted(self.times, high, "right")))
        return first, np.where(self.cards[number] == card, np.maximum(end - first, 0), 0)


def _together(watched: _Watched, stops: pa.Table, within: int, least: int, together: int) -> Iterator[pa.RecordBatch]:
    """Companions among the vehicles of ``stops``, which come by plate, card and time."""
    cars = stops["car"].combine_chunks().dictionary_encode()
    car, card, time = cars.indices.to_numpy().astype(np.int64), stops["card"].to_numpy(), stops["time"].to_numpy()
    low, high = np.maximum(time, _LEAST + within) - within, np.minimum(time, _MOST - within) + within
    # What the vehicle's stop before has met is not met again.
    again = np.append(False, (car[1:] == car[:-1]) & (card[1:] == card[:-1]))[: len(car)]
    low[again] = np.maximum(low[again], high[np.flatnonzero(again) - 1] + 1)
    first, n = watched.between(card, low, high)
    own = pc.fill_null(pc.index_in(cars.dictionary, watched.plates), -1).to_numpy(zero_copy_only=False)
    ends = np.cumsum(n)
    # Cut between vehicles, each of which meets a stop once at most.
    last = np.flatnonzero(np.append(car[1:] != car[:-1], True)[: len(car)])
    cuts = last[np.append(np.diff(ends[last] // together) > 0, True)[: len(last)]] + 1
    for begin, end in zip([0, *cuts[:-1]], cuts):
        size = n[begin:end]
        stop = np.repeat(np.arange(begin, end), size)
        met = np.arange(len(stop)) - np.repeat(np.cumsum(size) - size, size) + first[stop]
        other = watched.plate[met] != own[car[stop]]
        stop, met = stop[other], met[other]
        pair = car[stop] * len(watched.plates) + watched.plate[met]
        # Stable, so that a pair's meetings stay in the order of cards.
        order = np.argsort(pair, kind="stable")
        pair, stop, at = pair[order], stop[order], watched.at[met[order]]
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
        if not len(starts):
            continue
        new = np.append(True, card[stop[1:]] != card[stop[:-1]])
        new[starts] = True
        checkpoints = np.add.reduceat(new.astype(np.int64), starts)
        kept = checkpoints >= least
        found = pair[starts[kept]]
        yield pa.RecordBatch.from_arrays([
            watched.plates.take(pa.array(found % len(watched.plates))), cars.dictionary.take(pa.array(found // len(watched.plates))),
            pa.array(checkpoints[kept]), pa.array(np.diff(np.append(starts, len(pair)))[kept]),
            pa.array(np.minimum.reduceat(at, starts)[kept]), pa.array(np.maximum.reduceat(at, starts)[kept]),
        ], ["car", "companion", "checkpoints", "meetings", "first_time", "last_time"])


def _search(*limits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Watched stops come first, then all others by plate."""
        listed, rest, watched = [], [], None
        for batch in batches:
            seen = pc.sum(pc.invert(batch["other"])).as_py() or 0
            if seen:
                listed.append(batch.slice(0, seen))
            if seen == len(batch) or not listed:
                continue
            watched = watched or _Watched(pa.Table.from_batches(listed))
            rest.append(batch.slice(seen))
            # The last vehicle may go on in the next batch.
            car = batch["car"]
            whole = len(batch) - seen - (pc.sum(pc.equal(car.slice(seen), car[-1])).as_py())
            if whole:
                yield from _together(watched, pa.Table.from_batches([*rest[:-1], rest[-1].slice(0, whole)]), *limits)
                rest = [rest[-1].slice(whole)]
        if rest:
            yield from _together(watched, pa.Table.from_batches(rest), *limits)
    return search


def companions(found: DataFrame, plates: DataFrame, within: int = 60, least_checkpoints: int = 2,
               together: int = MEETINGS) -> DataFrame:
    """Plates that stop where a listed plate does, at most ``within`` seconds apart, at several checkpoints.

    ``found`` has each stop (``car, time, card``) once.  A stop of the listed
    plate counts once for a companion.  A task looks at about ``together`` meetings at once.
    """
    found = found.dropna()
    share = F.pmod(F.xxhash64("car"), F.lit(WATCHED_PARTS * OTHER_PARTS))
    column, row = F.floor(share / WATCHED_PARTS), share % WATCHED_PARTS

    def dealt(stops: DataFrame, other: bool, cell) -> DataFrame:
        return stops.select(F.lit(other).alias("other"), "car", "card", "time", cell.cast("int").alias("_cell"))

    across = F.explode(F.sequence(F.lit(0), F.lit(OTHER_PARTS - 1)))
    down = F.explode(F.sequence(F.lit(0), F.lit(WATCHED_PARTS - 1)))
    watched = found.join(plates.select("car").distinct(), "car", "left_semi").select("car", "card", "time", row.alias("_row"), across.alias("_column"))
    others = found.select("car", "card", "time", column.alias("_column"), down.alias("_row"))
    cell = F.col("_column") * WATCHED_PARTS + F.col("_row")
    both = dealt(watched, False, cell).unionByName(dealt(others, True, cell))
    # Nulls sort first, so the watched stops lead, in any order.
    ordered = both.repartitionById(WATCHED_PARTS * OTHER_PARTS, "_cell").sortWithinPartitions(
        *[F.when(F.col("other"), F.col(c)) for c in ("car", "card", "time")])
    return ordered.select("other", "car", "card", "time").mapInArrow(_search(within, least_checkpoints, together), _RESULT)
