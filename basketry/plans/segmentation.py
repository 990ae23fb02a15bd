"""Segment households on their features and profile the segments.

The feature table is standardised, k-means is swept over k = 4..8 (ten seeded
starts each), k is chosen by the largest squared-Euclidean silhouette, and
the choice is cross-checked by a Gaussian mixture and by refits on 80 %
resamples.  The segment table carries two PCA coordinates per household for
plots.  Profiles name each segment by rule and describe it in one sentence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clustering as cl
from basketry.operators import profiles as pr
from basketry.operators.household import HH
from basketry.plans.features import household_features
from basketry.session import checkpointed


@dataclass
class SegmentationRun:
    segments: DataFrame
    feature_names: list[str]
    selected_k: int
    evaluation: list[tuple] = field(default_factory=list)
    gmm_ari: float | None = None
    bootstrap: list[tuple] = field(default_factory=list)

    @property
    def silhouette(self) -> float | None:
        return next((r[3] for r in self.evaluation if r[0] == self.selected_k), None)

    @property
    def mean_bootstrap_ari(self) -> float | None:
        return sum(r[2] for r in self.bootstrap) / len(self.bootstrap) if self.bootstrap else None


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != HH]


def segment_households(features: DataFrame, k_values=cl.K_RANGE, seed: int = cl.SEED,
                       gmm_check: bool = True, bootstrap_runs: int = cl.BOOTSTRAP_RUNS) -> SegmentationRun:
    """Run the whole segmentation on a household feature table."""
    names = feature_columns(features)
    z = checkpointed(cl.standardize(features, names))
    sweep = cl.kmeans_k_sweep(z, names, k_values, seed, samples=cl.bootstrap_samples(z, bootstrap_runs, seed))
    labels = sweep.labels
    gmm_ari = None
    if gmm_check and sweep.best:
        gmm, _ = cl.gmm_labels(sweep.table, sweep.best.k, seed)
        gmm_ari = pr.adjusted_rand_index(gmm.join(labels, HH), "segment_id", "gmm_label").first()["ari"]
    boot = cl.bootstrap_stability(sweep, bootstrap_runs, seed)
    coords = cl.pca_coordinates(z, names)
    segments = labels.join(coords, HH).select(HH, "segment_id", "pca_1", "pca_2")
    return SegmentationRun(segments, names, sweep.selected_k, sweep.rows, gmm_ari, boot)


def run_metadata(run: SegmentationRun) -> dict:
    return {
        "selected_k": run.selected_k,
        "silhouette_score": run.silhouette,
        "gmm_ari_vs_kmeans": run.gmm_ari,
        "mean_bootstrap_ari": run.mean_bootstrap_ari,
        "k_evaluation": [{"k": k, "inertia": i, "silhouette": s} for k, _, i, s, _ in run.evaluation],
    }


def segment_profiles(features: DataFrame, segments: DataFrame, metadata: dict | None = None,
                     min_size: int = pr.MIN_SEGMENT_SIZE) -> DataFrame:
    """One row per segment: id, rule-based name, size, share, low-confidence
    flag, map of feature means, narrative, and the run metadata."""
    names = feature_columns(features)
    profile = checkpointed(pr.segment_feature_profile(features, segments, names))
    records = pr.profile_records(profile, pr.segment_sizes(segments, min_size), pr.segment_naming(profile))
    meta = metadata or {}
    k_eval = F.array(*[F.struct(F.lit(e["k"]).alias("k"), F.lit(e["inertia"]).cast("double").alias("inertia"),
                                F.lit(e["silhouette"]).cast("double").alias("silhouette"))
                       for e in meta.get("k_evaluation", [])]) if meta.get("k_evaluation") else \
        F.array().cast("array<struct<k:int,inertia:double,silhouette:double>>")
    metadata_col = F.struct(
        F.lit(meta.get("selected_k")).cast("int").alias("selected_k"),
        F.lit(meta.get("silhouette_score")).cast("double").alias("silhouette_score"),
        F.lit(meta.get("gmm_ari_vs_kmeans")).cast("double").alias("gmm_ari_vs_kmeans"),
        F.lit(meta.get("mean_bootstrap_ari")).cast("double").alias("mean_bootstrap_ari"),
        k_eval.alias("k_evaluation"))
    return records.withColumn("metadata", metadata_col).orderBy("id")


def segment_names(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("id").alias("segment_id"), "name")


def household_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments (with PCA coordinates) of the full household feature table."""
    features = checkpointed(household_features(spark, data_dir))
    return segment_households(features).segments


def segment_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the segments of the full household feature table."""
    features = checkpointed(household_features(spark, data_dir))
    run = segment_households(features)
    return segment_profiles(features, run.segments, run_metadata(run))


def segment_naming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based names of the segments, with the feature levels they read."""
    features = checkpointed(household_features(spark, data_dir))
    run = segment_households(features, gmm_check=False, bootstrap_runs=0)
    profile = pr.segment_feature_profile(features, run.segments, run.feature_names)
    return pr.segment_naming(profile)
