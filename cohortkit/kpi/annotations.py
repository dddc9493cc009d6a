"""App-level and total-level notes for the daily report.

Users write ``manual`` notes. Automatic notes flag an app's metrics as ``incomplete`` or explain a
revenue ``drop``, and are removed once they no longer apply.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total
from cohortkit.kpi.report import (
    COMPARABLE_DAYS,
    WEEKLY_LAG_DAYS,
    load_metrics_with_lookback,
)
from cohortkit.operators.calendar import explode_days
from cohortkit.operators.joins import left_join_all, union_by_name
from cohortkit.period import RUN_DATE, Period
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

TABLE = "report_notes"
DROP = Decimal("-0.05")
SPIKE_THRESHOLD = Decimal("0.1")
# Completeness thresholds per app and day: the minimum percentage of the previous day's phone
# count, and the minimum phone count on the next day.
COMPLETE_PERCENT, NEXT_DAY_PHONES = 90, 2

_NOTE_KEY = ["report_date", "level", "name"]


class Note(NamedTuple):
    """A manual note on an app, or on the total if ``app`` is None."""

    report_date: date
    text: str
    app: str | None = None


def _relative_change(value: Column, baseline_values: list[Column]) -> Column:
    """Return ``value / mean(baseline_values) - 1``, using decimals for exact threshold checks."""
    return F.try_divide(value * len(baseline_values), sum(baseline_values)) - 1


def explain_drops(metrics: DataFrame, days: Period) -> DataFrame:
    """Find days with an apparent revenue drop caused by a spike on a comparison day."""
    offsets = [0, *WEEKLY_LAG_DAYS]
    revenue = (
        metrics.withColumn("back", F.explode(F.lit(offsets)))
        .groupBy(F.date_add("event_day", "back").alias("report_date"))
        .agg(
            *(
                money_total("bookings", F.col("back") == n).alias(f"back_{n}")
                for n in offsets
            )
        )
        .filter(days.covers("report_date"))
    )
    revenue_by_lag = {n: F.col(f"back_{n}") for n in WEEKLY_LAG_DAYS}
    spike_dates, spike_labels = [], []
    for n, value in revenue_by_lag.items():
        baseline_values = [other for lag, other in revenue_by_lag.items() if lag != n]
        is_spike = _relative_change(value, baseline_values) > SPIKE_THRESHOLD
        spike_date = F.when(is_spike, F.date_sub("report_date", n).cast("string"))
        spike_dates.append(spike_date)
        spike_labels.append(
            F.concat(spike_date, F.lit(" ($"), value.cast("string"), F.lit(")"))
        )

    change = _relative_change(F.col("back_0"), list(revenue_by_lag.values()))
    template = "Revenue is %.1f%% below its four-week mean, which was raised by high revenue on %s."
    return revenue.filter(
        (change <= DROP) & F.coalesce(*spike_dates).isNotNull()
    ).select(
        "report_date",
        *alias_columns(
            revenue=F.col("back_0"),
            pct_change=change.cast("double"),
            high_days=F.concat_ws(",", *spike_dates),
            annotation=F.format_string(
                template,
                change.cast("double") * -100,
                F.concat_ws(" and ", *spike_labels),
            ),
        ),
    )


def find_incomplete_days(events: DataFrame, apps: DataFrame, days: Period) -> DataFrame:
    """Find app-days whose phone count dropped or whose next day's data has not started arriving."""
    keys = ["app_name", "event_day"]
    scan_period = days.widen(1, 1)
    phones = (
        events.filter(scan_period.covers("event_day"))
        .select(*keys, "synthetic_id")
        .dropna()
    )
    date_spine = (
        apps.select("app_name")
        .distinct()
        .withColumn("event_day", explode_days(scan_period))
    )
    app_window = Window.partitionBy("app_name").orderBy("event_day")
    template = "Figures may be incomplete: %d phones, with %d the day before and %d the day after."
    return (
        left_join_all(date_spine, [phones.distinct().groupBy(*keys).count()], keys)
        .withColumn("before", F.lag("count").over(app_window))
        .withColumn("after", F.lead("count").over(app_window))
        .filter(days.covers("event_day"))
        .filter(
            (F.col("count") * 100 < F.col("before") * COMPLETE_PERCENT)
            | (F.col("after") < NEXT_DAY_PHONES)
        )
        .select(
            F.col("event_day").alias("report_date"),
            "app_name",
            F.format_string(template, "count", "before", "after").alias("annotation"),
        )
    )


def _to_note_rows(df: DataFrame, kind: str, position: Column | int = 0) -> DataFrame:
    """Convert rows to the notes table schema. ``position`` breaks ties on ``created_at``."""
    app = F.col("app_name") if "app_name" in df.columns else F.lit(None)
    return df.select(
        "report_date",
        *alias_columns(
            level=F.when(app.isNull(), "total").otherwise("app"),
            name=F.coalesce(app, F.lit("all")),
            kind=F.lit(kind),
            annotation=F.col("annotation"),
            created_at=F.current_timestamp(),
            position=F.lit(position),
        ),
    )


def _replace_notes(ws: Workspace, days: Period, **notes_by_kind: DataFrame) -> None:
    table = ws.table(TABLE)
    notes = union_by_name(_to_note_rows(df, kind) for kind, df in notes_by_kind.items())
    retained_df = table.read_like(notes).filter(
        ~(F.col("kind").isin(*notes_by_kind) & days.covers("report_date"))
    )
    table.overwrite(union_by_name([retained_df, notes]))


def annotate_drops(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Replace only the revenue drop notes for ``days`` (default: the run date)."""
    days = days or Period.day(run_date)
    drops = materialize(explain_drops(load_metrics_with_lookback(ws, days), days))
    _replace_notes(ws, days, drop=drops)
    return drops


def update_notes(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Replace all automatic notes for ``days`` (default: the run date), preserving manual notes."""
    days = days or Period.day(run_date)
    metrics = materialize(load_metrics_with_lookback(ws, days))
    incomplete_days = find_incomplete_days(ws.inputs.events, metrics, days)
    _replace_notes(
        ws, days, drop=explain_drops(metrics, days), incomplete=incomplete_days
    )
    return get_display_notes(ws)


def add_notes(ws: Workspace, notes: Sequence[Note]) -> DataFrame:
    """Append manual notes, given oldest first, and return the notes to display."""
    schema = "position int, report_date date, annotation string, app_name string"
    df = ws.spark.createDataFrame(
        [(position, *note) for position, note in enumerate(notes)], schema
    )
    ws.table(TABLE).append(_to_note_rows(df.coalesce(1), "manual", F.col("position")))
    return get_display_notes(ws)


def add_note(
    ws: Workspace, report_date: date, text: str, app: str | None = None
) -> DataFrame:
    """Append a manual note on an app or on the total, and return the notes to display."""
    return add_notes(ws, [Note(report_date, text, app)])


def get_display_notes(ws: Workspace, manual_only: bool = False) -> DataFrame:
    """Return one note per date and app or total, with the note count in ``notes``.

    Manual notes take precedence over automatic ones, then newer over older.
    """
    is_manual = F.col("kind") == "manual"
    precedence = F.struct(is_manual, "created_at", "position")
    display_cols = {name: F.max_by(name, precedence) for name in ("kind", "annotation")}
    notes = ws.table(TABLE).read().filter(is_manual | (not manual_only))
    return notes.groupBy(*_NOTE_KEY).agg(
        *alias_columns(**display_cols, notes=F.count("*"))
    )


def revenue_drop_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate revenue drop notes for all days with four weeks of history."""
    return annotate_drops(Workspace.scratch(spark, data_dir), RUN_DATE, COMPARABLE_DAYS)
