"""Clusters of sparse profiles, such as users by their share of ratings in each genre."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

_SAMPLE = 2000
"""Profiles among which the first centres are drawn. All profiles take part in every later step."""
_SAME = 1e-12
"""Squared distances below this are rounding errors."""


def _distances(profiles: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each profile to each centre."""
    places, shares = (profiles[c].flatten().to_numpy() for c in ("places", "shares"))
    first = np.append(0, np.cumsum(profiles["places"].value_lengths().to_numpy()))[:-1]
    common = np.add.reduceat(centres.T[places] * shares[:, None], first, axis=0)
    own = np.add.reduceat(shares**2, first)
    return np.maximum(own[:, None] + (centres**2).sum(axis=1) - 2 * common, 0)


def _first_centres(profiles: DataFrame, k: int, width: int) -> np.ndarray:
    """k profiles of a sample, each drawn with a chance in proportion to its distance to those before."""
    rows = profiles.orderBy(F.xxhash64("id"), "id").limit(_SAMPLE).collect()
    sample = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        sample[i, r.places] = r.shares
    rng, centres = np.random.default_rng(0), sample[:1]
    while len(centres) < k:
        apart = ((sample[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        # Without a different profile left, the centre is taken twice and has no members.
        chance = apart / apart.sum() if apart.sum() > _SAME else None
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=chance)]])
    return centres


def _members(profiles: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each centre the number of profiles nearest to it and the sum of their shares, and how many
    profiles were nearer to another one of the centres `before`."""
    k, width = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, moved = np.zeros((k, width + 1)), 0
        for batch in batches:
            if len(batch):
                cluster = _distances(batch, centres).argmin(axis=1)
                moved += int((cluster != _distances(batch, before).argmin(axis=1)).sum())
                totals[:, width] += np.bincount(cluster, minlength=k)
                at = np.repeat(cluster, batch["places"].value_lengths().to_numpy()), batch["places"].flatten().to_numpy()
                np.add.at(totals, at, batch["shares"].flatten().to_numpy())
        cluster, place = np.nonzero(totals)
        columns = np.append(cluster, -1), np.append(place, 0), np.append(totals[cluster, place], moved)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total"])

    parts = profiles.mapInArrow(add_up, "cluster long, place long, total double")
    totals, moved = np.zeros((k, width + 1)), 0
    # A row for each cluster and place.
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        if cluster < 0:
            moved = int(total)
        else:
            totals[cluster, place] = total
    return totals[:, width], totals[:, :width], moved


def _farthest(profiles: DataFrame, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """The profile that is farthest from its nearest centre, and its squared distance."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = _distances(batch, centres).min(axis=1)
                best = int(distance.argmax())
                yield batch.slice(best, 1).append_column("distance", pa.array(distance[best : best + 1]))

    found = profiles.mapInArrow(search, "id long, places array<int>, shares array<double>, distance double")
    row, out = found.orderBy(F.desc("distance"), "id").first(), np.zeros(centres.shape[1])
    out[row.places] = row.shares
    return row.distance, out


def settled_clusters(shares: DataFrame, k: int, unsettled: float = 0.002) -> DataFrame:
    """Each id with its cluster, from 0 to k - 1.

    `shares` has id (long), place (int, from 0; what the share is of) and share (double), one row for each id and
    place. Centres move to the mean of their members until at most the fraction `unsettled` of all ids is
    nearer (in Euclidean distance) to another cluster's mean than to its own. A centre that loses all members takes
    the profile farthest from its own centre; clusters are only empty if there are fewer than k different profiles.

    Every round reads the profiles once; tasks add up their members, so the rows that reach the driver only depend on
    the number of clusters and places.
    """
    gathered = shares.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("p"))
    profiles = stored(gathered.select("id", F.col("p.place").alias("places"), F.col("p.share").alias("shares")), "profiles")
    n, width = profiles.agg(F.count(F.lit(1)), F.max(F.array_max("places"))).first()
    if not n:
        return profiles.select("id", F.lit(0).alias("cluster"))
    centres = before = _first_centres(profiles, k, width + 1)
    complete = False
    while True:
        members, totals, moved = _members(profiles, centres, before)
        # The centres are the means of the clusters around `before`.
        if complete and moved <= unsettled * n:
            break
        before = centres
        centres = np.where(members[:, None] > 0, totals / np.maximum(members, 1)[:, None], centres)
        empty, complete = np.flatnonzero(members == 0), True
        if len(empty):
            distance, profile = _farthest(profiles, before)
            if distance > _SAME:
                centres[empty[0]], complete = profile, False

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster = pa.array(_distances(batch, before).argmin(axis=1), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["id"], cluster], ["id", "cluster"])

    return profiles.mapInArrow(assign, "id long, cluster int")
