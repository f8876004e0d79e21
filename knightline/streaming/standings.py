"""Tournament standings kept up to date while records arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from knightline.operators import curate
from knightline.operators.openings import white_score
from knightline.operators.players import in_tournament, with_places
from knightline.schema import RECORD_SCHEMA, STORED_COLUMNS
from knightline.streaming.state import read_or_empty
from knightline.streaming.streams import record_stream, run_available

TOTALS = "Event string, player string, games bigint, points double, landed bigint, final boolean"
CHANGES = "Event string, player string, games bigint, points double, last_landed timestamp, final boolean, batch_id bigint"
# Records may land this much out of order.
LATENESS = "1 day"


class EventStandings(StatefulProcessor):
    """Holds an event's counted games and its players' totals, and a timer for when it has gone quiet.

    Gives out the totals of players whose games have just arrived, and those of all
    players when the event closes.
    """

    def __init__(self, idle_days: int) -> None:
        self.idle_ms = idle_days * 86_400_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counted = handle.getMapState("counted", "game string", "landed bigint")
        self.totals = handle.getMapState("totals", "player string", "games bigint, points double")
        self.latest = handle.getValueState("latest", "landed bigint")

    def _rows(self, event: str, totals: dict[str, tuple[int, float]], landed: int, final: bool) -> pd.DataFrame:
        rows = [(event, player, *total, landed, final) for player, total in totals.items()]
        return pd.DataFrame(rows, columns=["Event", "player", "games", "points", "landed", "final"])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new: dict[str, tuple] = {}
        for batch in rows:
            for game, landed, white, black, score in zip(batch["game"], batch["landed"], batch["white"], batch["black"], batch["score"]):
                # Of equal games the first landing counts.
                if game in new:
                    new[game] = min(new[game], (int(landed), white, black, score))
                elif not self.counted.containsKey((game,)):
                    new[game] = (int(landed), white, black, score)
        if not new:
            return
        changed: dict[str, tuple[int, float]] = {}
        for game, (landed, white, black, score) in new.items():
            self.counted.updateValue((game,), (landed,))
            for player, points in ((white, score), (black, 1 - score)):
                if player:
                    if player not in changed:
                        changed[player] = tuple(self.totals.getValue((player,))) if self.totals.containsKey((player,)) else (0, 0.0)
                    changed[player] = (changed[player][0] + 1, changed[player][1] + points)
        for player, total in changed.items():
            self.totals.updateValue((player,), total)
        latest = max(landed for landed, *_ in new.values())
        if self.latest.exists():
            before = self.latest.get()[0]
            self.handle.deleteTimer(before // 1000 + self.idle_ms)
            latest = max(latest, before)
        self.latest.update((latest,))
        self.handle.registerTimer(latest // 1000 + self.idle_ms)
        yield self._rows(key[0], changed, latest, False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        totals = {player[0]: tuple(total) for player, total in self.totals.iterator()}
        yield self._rows(key[0], totals, self.latest.get()[0], True)

    def close(self) -> None:
        pass


def live_event_standings(
    spark: SparkSession, source: str, changes_path: str, checkpoint: str, idle_days: int = 30, files_per_batch: int = 1
) -> DataFrame:
    """``Event, player, games, points, place, last_landed, closed`` after all records in ``source`` so far.

    Games count as in :func:`knightline.operators.players.event_standings`, each at its
    first landing. While the records stream in, the changed totals are appended to
    ``changes_path``; once an event has had no new game for ``idle_days``, all its totals
    follow, marked ``final``. A later game opens it again. Progress and totals are kept in
    ``checkpoint``, so a restart goes on where the stream stopped.
    """
    stream = record_stream(spark, source, files_per_batch).withWatermark("landed_at", LATENESS)
    kept = curate.curate_games(stream, keep=("record_id", "landed_at"), dedupe_key=None).where(in_tournament())
    games = kept.select(
        "Event",
        F.sha2(F.to_json(F.struct(*STORED_COLUMNS), {"ignoreNullFields": "false"}), 256).alias("game"),
        F.unix_micros("landed_at").alias("landed"),
        F.col("White_Player").alias("white"),
        F.col("Black_Player").alias("black"),
        white_score().alias("score"),
        "landed_at",
    )
    changes = games.groupBy("Event").transformWithStateInPandas(EventStandings(idle_days), TOTALS, "Update", "EventTime")

    def append(batch: DataFrame, batch_id: int) -> None:
        landed = F.timestamp_micros("landed").alias("last_landed")
        rows = batch.select("Event", "player", "games", "points", landed, "final", F.lit(batch_id).cast("bigint").alias("batch_id"))
        rows.write.mode("append").parquet(changes_path)

    run_available(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append), spark)
    return current_standings(spark, source, changes_path, idle_days)


def current_standings(spark: SparkSession, source: str, changes_path: str, idle_days: int = 30) -> DataFrame:
    """The standings that the changes written so far add up to, and which events are closed by now."""
    changes = read_or_empty(spark, changes_path, CHANGES)
    latest = F.max(F.struct("games", "points")).alias("latest")  # totals only grow
    totals = changes.groupBy("Event", "player").agg(latest).select("Event", "player", "latest.*")
    landed = changes.groupBy("Event").agg(F.max("last_landed").alias("last_landed"))
    now = F.broadcast(spark.read.schema(RECORD_SCHEMA).parquet(source).agg(F.max("landed_at").alias("now")))
    closed = F.col("now") > F.col("last_landed") + F.make_dt_interval(F.lit(idle_days))
    return with_places(totals).join(landed, "Event").join(now).select(
        "Event", "player", "games", "points", "place", "last_landed", closed.alias("closed")
    )
