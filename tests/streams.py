"""Test harness that feeds streaming queries one file at a time."""

import re
from datetime import datetime

from stakewatch.sources.json_lines import stream_json
from stakewatch.sources.stored import read_current
from stakewatch.streaming.monitor import NO_AUDIT, QueryMonitor
from stakewatch.streaming.run import drain, running
from tests.builders import bet, land, secs_of


def win(secs, **fields):
    """Build a winning bet that triggers an alert for its window."""
    return bet(secs, win=99.0, **fields)


class StreamHarness:
    """Manages the input directory, output and checkpoint of a streaming test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.folder = root / "feed"
        self.output, self.checkpoint, self.state = (
            str(root / name) for name in ("output", "checkpoint", "state")
        )
        self.folder.mkdir()

    @property
    def bets(self):
        return stream_json(self.spark, str(self.folder))

    def run(self, stages, *files, audit=NO_AUDIT):
        """Start the queries, process the files one at a time, stop, and return the micro-batch log."""
        with running(self.spark, *stages) as queries:
            drain(queries)
            for rows in files:
                land(self.folder, rows)
                drain(queries)
            return QueryMonitor(self.spark, queries, audit).poll()

    def rows(self, *columns, upserted=False):
        output_df = (
            read_current(self.spark, self.output)
            if upserted
            else self.spark.read.parquet(self.output)
        )
        rows = output_df.select(*columns).collect()
        return sorted(
            tuple(
                secs_of(value) if isinstance(value, datetime) else value
                for value in row
            )
            for row in rows
        )

    def state_rows(self, checkpoint=None, **options):
        """Count the rows in a stopped query's state store."""
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(checkpoint or self.checkpoint)
            .count()
        )

    def forget_last_commit(self, batch):
        """Roll back the checkpoint to simulate a crash after ``batch`` was written but before it was committed."""
        for log_name in ("commits", "offsets"):
            for entry in (self.root / "checkpoint" / log_name).iterdir():
                batch_id = int(re.search(r"\d+", entry.name).group())
                if batch_id > batch or (batch_id == batch and log_name == "commits"):
                    entry.unlink()
