"""Jobs over the live feed, the command log and the stored rules (batch forms)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.states import utc_date
from hearth.operators import evaluation as E
from hearth.operators import feed as FD
from hearth.operators import live as LV
from hearth.operators import routines as RT
from hearth.operators import rules as R
from hearth.operators.history import device_catalog
from hearth.plans.history_jobs import features_of
from hearth.sources.tables import Tables
from hearth.streaming import jobs as SJ
from hearth.streaming.folds import Monitor
from hearth.streaming.keyed import fold_sorted


class _Inputs:
    """The shared inputs of the controller jobs, built once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        t = Tables(spark, data_dir)
        self.tables = t
        self.catalog = device_catalog(t.home_options)
        self.events = FD.feed_events(t.state_feed)
        self.commands = t.command_log

    def guards(self):
        return FD.guard_blocks(self.events, self.commands, self.catalog)

    def verdicts(self) -> DataFrame:
        return R.verify_rules(R.merge_rules(R.rule_context(self.tables.device_rules)))

    def decisions(self) -> DataFrame:
        _, blocks = self.guards()
        preds = FD.standin_predictions(self.events, self.catalog)
        return FD.decide_commands(preds, self.events, self.verdicts(), blocks, self.catalog)


def rule_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_context(Tables(spark, data_dir).device_rules)


def merge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merge_rules(R.rule_context(Tables(spark, data_dir).device_rules)).select(
        "home_id", "entity_id", "context_key", "state", "learned_at", "copies"
    )


def verify_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).verdicts()


def flap_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.flap_guard(Tables(spark, data_dir).command_log)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return FD.attribute_changes(FD.actuator_changes(i.events, i.catalog), i.commands)


def manual_override(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    attributed = FD.attribute_changes(FD.actuator_changes(i.events, i.catalog), i.commands)
    return FD.manual_override(attributed, i.commands)


def apply_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    _, blocks = i.guards()
    return FD.apply_blocks(i.commands, blocks)


def learn_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    return FD.learn_rules(i.events, i.commands, i.catalog)


def decide_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Inputs(spark, data_dir).decisions()


def extract_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor changes that people follow by switching the same device by hand."""
    i = _Inputs(spark, data_dir)
    attributed = FD.attribute_changes(FD.actuator_changes(i.events, i.catalog), i.commands)
    return RT.extract_routines(i.events, attributed, i.catalog)


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home's states at each sensor event, encoded as the training rows are."""
    i = _Inputs(spark, data_dir)
    return LV.live_features(i.events, i.catalog, features_of(i.tables)[1])


def last_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    ev = E.evaluate_scores(i.tables.holdout_scores)
    board = E.leaderboard(E.metrics_table(ev), flags=ev)
    return FD.last_predictions(board, FD.standin_predictions(i.events, i.catalog))


def monitor_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week (from Monday, UTC), how often each stored champion agreed with what people switched by hand."""
    t = Tables(spark, data_dir)
    rows = [SJ.event_rows(t.state_feed), SJ.sent_rows(t.command_log), SJ.device_rows(t.home_options), SJ.champion_rows(t.champion_models)]
    columns = ["home_id", "at", "kind", "id", "body"]
    judged = fold_sorted(reduce(DataFrame.union, [r.select(*columns) for r in rows]), ["home_id"], Monitor())
    day = utc_date(F.timestamp_micros("at"))
    said, did = F.col("prediction") == 1, F.col("label") == 1

    def share(part, whole):
        return F.when(F.count_if(whole) == 0, 0.0).otherwise(F.count_if(part & whole) / F.count_if(whole))

    return judged.groupBy("home_id", "actuator", F.date_sub(day, F.weekday(day)).alias("week"), "classifier_name").agg(
        F.count("*").alias("changes"), F.count_if(said == did).alias("agreed"),
        share(did, said).alias("precision"), share(said, did).alias("recall"),
    )
