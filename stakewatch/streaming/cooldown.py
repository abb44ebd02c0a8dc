"""Throttle notifications to one per player per cooldown period, and count the suppressed alerts."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from stakewatch.operators.detector import RULE_FLAGS
from stakewatch.operators.relational import drop_nulls
from stakewatch.streaming.checkpoints import get_pinned_setting
from stakewatch.streaming.run import state_partitions
from stakewatch.streaming.sinks import to_table

try:
    from google import protobuf
except ImportError:
    protobuf = None

COOLDOWN_SECS = 300
# Enough buckets to balance the state partitions. Each additional bucket costs one Python call per batch.
BUCKETS_PER_PARTITION = 16

_FLAGS_SCHEMA = ", ".join(f"{flag} boolean" for flag in RULE_FLAGS)


def apply_cooldown(
    alerts_df: DataFrame, cooldown_secs: int = COOLDOWN_SECS, *, buckets: int
) -> DataFrame:
    """Emit an alert only if none was emitted for the same player in the last ``cooldown_secs``.

    ``held_back`` counts the alerts suppressed since the previous notification. Each decision depends on the
    previous one, so this cannot be expressed as an aggregation. Alerts may be unordered within a batch, but must
    not predate those of an earlier batch, which always holds for closed windows. Alerts with a null
    ``player_id`` are dropped.

    Players are hashed into ``buckets`` so that Python is invoked once per bucket per batch, and each player is
    an entry in the bucket's map state. A batch reads and writes only the entries of the players it contains,
    and each call buffers only its bucket's rows, at most one alert per player and window. Once per cooldown
    period, each bucket scans its recently notified players and evicts those with an expired cooldown and no
    suppressed alerts.
    """
    if cooldown_secs < 1 or buckets < 1:
        raise ValueError("cooldown_secs and buckets must be positive")
    if protobuf is None:
        raise ImportError(
            "Spark's map state needs the protobuf package on every machine"
        )

    # Defined locally and self-contained, so it can be serialized to executors without this package installed.
    class CooldownProcessor(StatefulProcessor):
        def init(self, handle):
            self.players = handle.getMapState(
                "players", "player_id string", "quiet_until bigint, held bigint"
            )
            self.notified = handle.getListState(
                "notified", "player_id string, quiet_until bigint"
            )
            self.next_sweep = handle.getValueState("next_sweep", "due bigint")

        def handleInputRows(self, key, rows, timerValues):
            alerts_by_player = {}
            for _bucket, player_id, *alert in rows:
                alerts_by_player.setdefault(player_id, []).append(alert)
            latest_start = max(
                max(player_alerts)[0] for player_alerts in alerts_by_player.values()
            )
            new_cooldowns = []
            for player_id, player_alerts in alerts_by_player.items():
                player_state = self.players.getValue((player_id,))
                cooldown_end, suppressed_count = player_state or (
                    min(player_alerts)[0],
                    0,
                )
                for start, *flags in sorted(player_alerts):
                    if start < cooldown_end:
                        suppressed_count += 1
                    else:
                        yield Row(
                            player_id=player_id,
                            start=start,
                            **dict(zip(RULE_FLAGS, flags)),
                            held_back=suppressed_count,
                        )
                        cooldown_end = start + cooldown_secs
                        suppressed_count = 0
                if suppressed_count or cooldown_end > latest_start:
                    self.players.updateValue(
                        (player_id,), (cooldown_end, suppressed_count)
                    )
                    new_cooldowns += (
                        [] if suppressed_count else [(player_id, cooldown_end)]
                    )
                elif player_state:
                    self.players.removeKey((player_id,))
            self.sweep(latest_start)
            if new_cooldowns:
                self.notified.appendList(new_cooldowns)

        def sweep(self, latest_start):
            if (
                next_sweep_time := self.next_sweep.get()
            ) and latest_start < next_sweep_time[0]:
                return
            active_cooldowns = []
            for player_id, cooldown_end in self.notified.get():
                if cooldown_end > latest_start:
                    active_cooldowns.append((player_id, cooldown_end))
                elif self.players.getValue((player_id,)) == (cooldown_end, 0):
                    self.players.removeKey((player_id,))
            if active_cooldowns:
                self.notified.put(active_cooldowns)
            else:
                self.notified.clear()
            self.next_sweep.update(
                ((latest_start // cooldown_secs + 1) * cooldown_secs,)
            )

    bucket = F.pmod(F.xxhash64("player_id"), F.lit(buckets))
    notifications_df = (
        drop_nulls(alerts_df, "player_id")
        .select(
            bucket.alias("bucket"),
            "player_id",
            F.unix_seconds("window_start").alias("start"),
            *RULE_FLAGS,
        )
        .groupBy("bucket")
        .transformWithState(
            CooldownProcessor(),
            f"player_id string, start bigint, {_FLAGS_SCHEMA}, held_back bigint",
            "append",
            "none",
        )
    )
    return notifications_df.select(
        "player_id",
        F.timestamp_seconds("start").alias("window_start"),
        *RULE_FLAGS,
        "held_back",
    )


def cooldown_checkpoint(state_dir: str) -> str:
    """Return the checkpoint location for the cooldown query's progress and player state."""
    return f"{state_dir}/checkpoints/cooldown"


def cooldown_job(
    alerts_df: DataFrame,
    state_dir: str,
    output: str,
    cooldown_secs: int = COOLDOWN_SECS,
    buckets: int | None = None,
) -> list[DataStreamWriter]:
    """Build a job that appends notifications for a stream of flagged windows to ``output``.

    By default, ``buckets`` scales with the number of state partitions. It is persisted with the checkpoint,
    so it only needs to be specified on the first start.
    """
    spark = alerts_df.sparkSession
    checkpoint = cooldown_checkpoint(state_dir)
    buckets = get_pinned_setting(
        spark,
        checkpoint,
        "buckets",
        buckets,
        BUCKETS_PER_PARTITION * state_partitions(spark),
    )
    return [
        to_table(
            apply_cooldown(alerts_df, cooldown_secs, buckets=buckets),
            output,
            checkpoint,
        )
    ]
