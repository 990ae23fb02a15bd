"""Jobs that write tables: source ingest, the full refresh chain, upserts.

Every table is written through :mod:`basketry.plans.outputs`, so a table is
visible only once complete, and no job deletes anything it did not make in the same run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cards
from basketry.operators import demographics as demo
from basketry.operators import household as hh
from basketry.operators import personalize as per
from basketry.plans import features as feat
from basketry.plans import outputs
from basketry.plans import segmentation as seg
from basketry.session import checkpointed, shared_dir
from basketry.sources.checks import check_sources, column_contents
from basketry.sources.deliveries import ORIGINAL, read_delivery
from basketry.sources.tables import SOURCE_TABLES, conform, read_table

HH = hh.HH


def output_name(data_dir: str) -> str:
    """A folder name of its own for the outputs of each data folder."""
    whole = data_dir.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9.-]+", "_", whole.rpartition("/")[2])
    return f"{last}-{hashlib.sha256(whole.encode()).hexdigest()[:32]}"


# --------------------------------------------------------------------------- ingest

def source_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check the eight sources, then write each with its declared types as a
    new committed run of ``<out_dir>/<table>``; rows read and written per table."""
    check_sources(spark, data_dir, count_rows=False)
    rows = []
    for name in SOURCE_TABLES:
        typed = conform(read_table(spark, data_dir, name), name)
        n_read = typed.count()
        _, n_written = outputs.write_committed(typed, out_dir, name)
        rows.append((name, n_read, n_written))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def source_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the sources below the session's shared folder."""
    return source_ingest(spark, data_dir, f"{shared_dir(spark)}/typed/{output_name(data_dir)}")


def load_deliveries(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the eight sources from CSV into typed tables and report what each column holds.

    Rows with a value that doesn't fit its type go whole, with their original text,
    to ``<out_dir>/<table>_rejected``; all others go to ``<out_dir>/<table>``.  Returns
    one row per table and column: rows loaded and rejected, NULLs and distinct
    values.  Every file is checked before the first table is written.
    """
    deliveries = {name: read_delivery(spark, csv_dir, name) for name in SOURCE_TABLES}
    report = []
    for name, rows in deliveries.items():
        fits = F.col(ORIGINAL).isNull()
        path, n_loaded = outputs.write_committed(rows.where(fits).drop(ORIGINAL), out_dir, name)
        # All columns are kept: Spark only checks the values of columns that it is asked for.
        _, n_rejected = outputs.write_committed(rows.where(~fits), out_dir, f"{name}_rejected")
        report += [(name, c, n_loaded, n_rejected, n_null, n_distinct)
                   for c, n_null, n_distinct in column_contents(spark.read.parquet(path)).collect()]
    return spark.createDataFrame(report, "table_name string, column_name string, rows_loaded bigint, "
                                         "rows_rejected bigint, n_null bigint, n_distinct bigint")


# --------------------------------------------------------------------------- full refresh

def full_refresh(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """Run the batch chain from sources to cards, one table per output.

    All tables of a run become visible together, when the last is written; read them with
    :func:`basketry.plans.outputs.read_latest_run`.  Stages run in order and read what
    earlier stages of the same run have written.  A run that was stopped is finished by the next call,
    which redoes only the stage that was under way and those after it.  A finished run is
    reused as it is, unless ``force`` asks for a new one.  Two refreshes of one folder
    must not run at the same time.
    """
    check_sources(spark, data_dir, count_rows=False)
    run, finished = outputs.open_run(spark, out_dir, fresh=force)
    report: dict[str, tuple[int, bool]] = {}

    def stage(build: Callable[[], dict[str, DataFrame]], *tables: str) -> None:
        found = {t: outputs.latest_committed(spark, run, t) for t in tables}
        frames = {} if all(found.values()) else build()
        for t in tables:
            report[t] = (outputs.write_committed(frames[t], run, t)[1], False) if frames else (found[t][1], True)

    def source(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def read(t: str) -> DataFrame:
        return outputs.read_committed(spark, run, t)

    def segmentation() -> dict[str, DataFrame]:
        features = read("household_features")
        found = seg.segment_households(features)
        segments = checkpointed(found.segments)
        return {"household_segments": segments,
                "segment_profiles": seg.segment_profiles(features, segments, seg.run_metadata(found))}

    def recommendations() -> dict[str, DataFrame]:
        return {"segment_recommendations": per.product_recommendations(
            source("transaction_data"), source("product"), read("household_segments"),
            seg.segment_names(read("segment_profiles")))}

    def uplift() -> dict[str, DataFrame]:
        spend = per.campaign_window_spend(source("transaction_data"), source("campaign_table"), source("campaign_desc"))
        return {"campaign_uplift": per.campaign_uplift(spend, read("household_segments"))}

    def card_texts() -> dict[str, DataFrame]:
        segments = read("household_segments")
        narratives = read("segment_profiles").select(F.col("id").alias("segment_id"),
                                                     F.col("name").alias("segment_name"), "narrative")
        return {"segment_cards": cards.cards_of(read("household_features"), segments, narratives,
                                                read("segment_recommendations"), read("campaign_uplift"))}

    stage(lambda: {"household_features_raw": hh.household_etl(source("transaction_data")).orderBy(HH)},
          "household_features_raw")
    stage(lambda: {"household_features": feat.household_features(spark, data_dir)}, "household_features")
    stage(segmentation, "household_segments", "segment_profiles")
    stage(recommendations, "segment_recommendations")
    stage(uplift, "campaign_uplift")
    stage(card_texts, "segment_cards")
    if not finished:
        outputs.commit_run(spark, run)
    return spark.createDataFrame([(t, *found) for t, found in report.items()],
                                 "table_name string, rows bigint, skipped boolean")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full chain with outputs below the session's shared folder."""
    return full_refresh(spark, data_dir, f"{shared_dir(spark)}/refresh/{output_name(data_dir)}")


# --------------------------------------------------------------------------- upserts

def merge_window(rows: DataFrame, out_dir: str, window: str) -> None:
    """Add a window of new transactions to the household table below ``out_dir``.

    Only the new rows and what is stored of their households are read, never old
    transactions.  Every merge writes the new state of the households it touches, and
    the baskets, days and products that they hadn't had before, so that distinct counts
    stay exact across windows.  A window that is merged again changes nothing.
    """
    spark = rows.sparkSession
    merged = [run for run in outputs.committed_runs(spark, out_dir, "households") if "_" in run]
    if any(run.partition("_")[2] == window for run in merged):
        return
    run = f"{outputs.new_run_id()}_{window}"
    held = outputs.read_all_committed(spark, out_dir, "households")
    seen = spark.read.parquet(*[f"{out_dir}/household_keys/{run}" for run in merged]) if merged else None
    new = checkpointed(hh.household_sums(rows))
    keys = hh.household_keys(rows)
    if seen is not None:
        keys = keys.join(seen.join(new.select(HH), HH, "left_semi"), seen.columns, "left_anti")
    path, _ = outputs.write_committed(keys, out_dir, "household_keys", run)
    states = new.join(hh.key_counts(spark.read.parquet(path)), HH, "left").fillna(0, list(hh.KEYS))
    if held is not None:
        touched = held.join(new.select(HH), HH, "left_semi")
        states = hh.merged_states(newest_states(touched).drop("version").unionByName(states))
    # the households are committed last: keys without them belong to a merge that was stopped
    outputs.write_committed(states.withColumn("version", F.lit(run)), out_dir, "households", run)
    outputs.merge_parts(spark, out_dir, "households", newest_states)


def newest_states(states: DataFrame) -> DataFrame:
    """The state of each household after the last merge that touched it."""
    return hh.newest(states, "version")


def household_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The household measures after all merged windows, as :func:`household_etl` gives them for all rows."""
    return hh.state_measures(newest_states(outputs.read_all_committed(spark, out_dir, "households")))


def household_feature_upsert(spark: SparkSession, data_dir: str, out_dir: str,
                             cut: str = "2025-07-01 00:00:00Z") -> DataFrame:
    """Build the household table from rows ingested before ``cut``, then merge
    the rows ingested from ``cut`` on; returns the final table.

    ``cut`` names its time zone, so the session's doesn't matter."""
    txn = read_table(spark, data_dir, "transaction_data")
    t = F.to_timestamp(F.lit(cut))
    merge_window(txn.where(F.col("ingested_at") < t), out_dir, "before")
    merge_window(txn.where(F.col("ingested_at") >= t), out_dir, "after")
    return household_table(spark, out_dir)


def household_feature_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_feature_upsert(spark, data_dir,
                                    f"{shared_dir(spark)}/upsert/{outputs.new_run_id()}")


def merge_dimension(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert keyed rows: rows of ``updates`` replace rows with the same key."""
    if current is None:
        return updates
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def household_demographic_merge(spark: SparkSession, data_dir: str, dim_dir: str) -> DataFrame:
    """Reduce survey rows to one record per household and upsert them into the
    household dimension at ``dim_dir``; returns the dimension."""
    records = demo.demographic_records(read_table(spark, data_dir, "hh_demographic"))
    current = outputs.read_committed(spark, dim_dir, "household_dimension")
    outputs.write_committed(merge_dimension(current, records, HH), dim_dir, "household_dimension")
    return outputs.read_committed(spark, dim_dir, "household_dimension")


def household_demographic_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_demographic_merge(spark, data_dir,
                                       f"{shared_dir(spark)}/dimension/{output_name(data_dir)}")
