"""Protect a stream's watermark from clock skew.

The watermark tracks the maximum event time and never decreases. A single bet dated a year ahead therefore makes
every stage drop all other bets as late for a year, even across restarts. A valid bet cannot be newer than its source
file, so the guard quarantines future-dated bets before they reach any watermark. It compares against the file's
modification time rather than processing time, so backlogs and replayed batches give the same result as a live run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.operators.lateness import is_ahead
from stakewatch.schemas import BET_FIELDS
from stakewatch.sources.json_lines import read_json
from stakewatch.streaming.sinks import to_table


@dataclass(frozen=True)
class ClockSkewGuard:
    """Quarantines bets whose ``event_time`` is more than ``max_lead_secs`` after ``arrived_at``.

    Set ``max_lead_secs`` to None to disable the check. An accepted bet can still push the watermark ahead by
    ``max_lead_secs``, so keep that value close to the watermark delay.
    """

    max_lead_secs: int | None

    def __post_init__(self):
        if self.max_lead_secs is not None and self.max_lead_secs < 0:
            raise ValueError("max_lead_secs must not be negative")

    def trusted(self, bets_df: DataFrame) -> DataFrame:
        """Return the bets that pass the clock skew check, including those with a null ``event_time``."""
        return bets_df.filter(~is_ahead(self.max_lead_secs))

    def read(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read the bets in ``files`` that pass the check, so that ``LateDataAudit`` excludes quarantined bets."""
        return self.trusted(read_json(spark, files, origin=True)).select(*BET_FIELDS)

    def job(
        self, bets_df: DataFrame, state_dir: str, output: str
    ) -> list[DataStreamWriter]:
        """Build a stateless stage that appends quarantined bets to ``output``, or no stage if the check is disabled."""
        if self.max_lead_secs is None:
            return []
        return [
            to_table(
                bets_df.filter(is_ahead(self.max_lead_secs)),
                output,
                f"{state_dir}/checkpoints/ahead",
            )
        ]
