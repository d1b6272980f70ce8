"""Bursts of reviews: runs of days on which a business gets unusually many.

A business is busy on a day if the week that ends on it has at least min_reviews
reviews, and more than the four weeks before that week. A burst is a longest run
of busy days. Its last days may lie after the last review, as the week moves on.

Each business keeps its reviews per day as streaming state, so a late review
revises the bursts around its own day, and may create or undo some.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.functions.sqltext import DISTINCT_REVIEWS

WEEK, BEFORE = 7, 28
BURSTS = "business_id string, bursts array<struct<first_day: date, last_day: date, peak: bigint>>, closed boolean"
QUIET_MS = WEEK * 24 * 60 * 60 * 1000


def find_bursts(days: np.ndarray, counts: np.ndarray, min_reviews: int) -> list[tuple[int, int, int]]:
    """(first day, last day, peak) of every burst; days are distinct, ascending day numbers."""
    total = np.concatenate(([0], np.cumsum(counts)))
    until = lambda day: total[np.searchsorted(days, day, side="right")]
    # Only days within a week after a review can be busy.
    near = np.unique(days[:, None] + np.arange(WEEK))
    recent = until(near) - until(near - WEEK)
    busy = (recent >= min_reviews) & (recent > until(near - WEEK) - until(near - WEEK - BEFORE))
    near, recent = near[busy], recent[busy]
    if not len(near):
        return []
    starts = np.concatenate(([0], np.flatnonzero(np.diff(near) > 1) + 1))
    ends = np.append(starts[1:], len(near)) - 1
    return list(zip(near[starts].tolist(), near[ends].tolist(), np.maximum.reduceat(recent, starts).tolist()))


def _count_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reviews per business and day within each batch, so that a busy business sends few rows."""
    for batch in batches:
        yield batch.groupby(["business_id", "day"], as_index=False, dropna=False)["reviews"].sum()


def _watch(min_reviews: int, quiet_ms: int) -> Callable:
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, counts = (np.array(part, np.int64) for part in (state.get if state.exists else ([], [])))
        closed = state.hasTimedOut
        if not closed:
            arrived = pd.concat(list(batches)).groupby("day")["reviews"].sum()
            days, place = np.unique(np.concatenate((days, arrived.index.to_numpy(np.int64))), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, arrived.to_numpy(np.int64)))).astype(np.int64)
            state.update((days.tolist(), counts.tolist()))
            state.setTimeoutDuration(quiet_ms)
        date = lambda day: (np.datetime64(0, "D") + day).item()
        bursts = [{"first_day": date(a), "last_day": date(b), "peak": peak} for a, b, peak in find_bursts(days, counts, min_reviews)]
        yield pd.DataFrame({"business_id": [key[0]], "bursts": [bursts], "closed": [closed]})

    return update


def watch_bursts(reviews: DataFrame, min_reviews: int = 3, quiet_ms: int = QUIET_MS) -> DataFrame:
    """From a stream of distinct, dated reviews: each updated business with all its bursts.

    When a business has had no review for quiet_ms milliseconds its row comes once
    more, with closed set; its next review opens it again.
    """
    days = reviews.select("business_id", F.unix_date(F.to_date("date")).alias("day"), F.lit(1).cast("long").alias("reviews"))
    counted = days.mapInPandas(_count_days, "business_id string, day int, reviews long")
    return counted.groupBy("business_id").applyInPandasWithState(
        _watch(min_reviews, quiet_ms), BURSTS, "days array<long>, counts array<long>", "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


# ---- oracle SQL (DuckDB over the raw tables), used by the tests ----------------

REVIEW_BURSTS_SQL = f"""
WITH {DISTINCT_REVIEWS},
daily AS (SELECT business_id, CAST(date AS DATE) AS day, count(*) AS n FROM dreviews WHERE date IS NOT NULL GROUP BY 1, 2),
near AS (SELECT DISTINCT business_id, day + CAST(i AS INT) AS day FROM daily, range(7) t(i)),
sums AS (
  SELECT near.business_id, near.day, coalesce(sum(n) FILTER (daily.day > near.day - 7), 0) AS recent,
         coalesce(sum(n) FILTER (daily.day <= near.day - 7), 0) AS before
  FROM near JOIN daily ON near.business_id = daily.business_id AND daily.day BETWEEN near.day - 34 AND near.day
  GROUP BY 1, 2),
busy AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY business_id ORDER BY day) AS INT) AS run
  FROM sums WHERE recent >= 3 AND recent > before)
SELECT business_id, min(day) AS first_day, max(day) AS last_day, CAST(max(recent) AS BIGINT) AS peak
FROM busy GROUP BY business_id, run"""
