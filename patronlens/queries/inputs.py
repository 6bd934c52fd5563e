"""Input and output table access for queries, and defaults for the sample data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.arms import Arm, load_arms
from patronlens.operators.events import flatten
from patronlens.operators.feature_store import live_profiles
from patronlens.sources import tables
from patronlens.sources.scratch import scratch_folder
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import default_checkpoint

# The sample data ends at this time, and its webhooks are signed with this dummy key.
SAMPLE_AS_OF = datetime(2025, 6, 30, 18)
SAMPLE_SIGNING_KEY = "made-up-webhook-secret"


class Inputs(Warehouse):
    """A warehouse with readers that return its standard tables in the form that operators expect."""

    def events(self) -> DataFrame:
        return flatten(self.read(tables.CUSTOMER_EVENTS))

    def deliveries(self) -> DataFrame:
        return self.read(tables.WEBHOOK_DELIVERIES)

    def counters(self, since: datetime | None = None) -> DataFrame:
        return self.read(tables.CUSTOMER_COUNTERS, since=since)

    def membership(self) -> DataFrame:
        return self.read(tables.SEGMENT_MEMBERSHIP)

    def feature_store(self) -> DataFrame:
        return self.read(tables.FEATURE_HASHES)

    def profiles(self, as_of: datetime) -> DataFrame:
        return live_profiles(self.feature_store(), as_of)

    def decisions(self) -> DataFrame:
        return self.read(tables.DECISION_LOG)

    def rewards(self) -> DataFrame:
        return self.read(tables.REWARD_LOG)

    def campaigns(self) -> DataFrame:
        return self.read(tables.CAMPAIGNS)

    def actions(self) -> DataFrame:
        return self.read(tables.CAMPAIGN_ACTIONS)

    def arms(self) -> list[Arm]:
        return load_arms(self.read(tables.BANDIT_ARMS))


class IncrementalInputs(Inputs):
    """Inputs, output warehouse and checkpoint directory for an incremental ``job`` that resumes from its last run."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job: str,
        output: str | None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, root)
        self.output = open_output(spark, output)
        self.checkpoint = checkpoint or default_checkpoint(self.output)
        self._anchor = f"{self.checkpoint}/{job}-inputs"

    def follow(self, table: tables.Table) -> DataFrame:
        return self.stream(table, anchor=self._anchor)

    def follow_events(self) -> DataFrame:
        return flatten(self.follow(tables.CUSTOMER_EVENTS))


def open_output(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output or scratch_folder(spark))
