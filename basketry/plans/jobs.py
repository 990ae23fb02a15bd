"""Batch jobs over a data folder of retail tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame; callers
decide whether to show, count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import answers as ans
from basketry.operators import baskets
from basketry.operators import clustering as cl
from basketry.operators import coupons
from basketry.operators import demographics as demo
from basketry.operators import departments as dep
from basketry.operators import household as hh
from basketry.operators import personalize as per
from basketry.operators import placement, repurchase
from basketry.operators import retrieval as ret
from basketry.operators.profiles import adjusted_rand_index
from basketry.plans import outputs, scoring
from basketry.session import checkpointed, shared_dir
from basketry.sources.checks import check_sources, source_schema_check
from basketry.sources.tables import read_table

HH = hh.HH


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _txn(spark, data_dir):
    return _t(spark, data_dir, "transaction_data")


def _enriched(spark, data_dir):
    return hh.enrich_transactions(_txn(spark, data_dir), _t(spark, data_dir, "product"))


# --------------------------------------------------------------------------- sources

def schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns of the eight sources; fails naming everything missing."""
    return source_schema_check(spark, data_dir)


# --------------------------------------------------------------------------- household ETL

def txn_product_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction line with its department, brand and commodity."""
    return _enriched(spark, data_dir)


def basket_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, spend, products, first day and week per household basket."""
    return hh.basket_stats(_txn(spark, data_dir))


def household_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw household table of validated sources, written in household order and read back."""
    check_sources(spark, data_dir, count_rows=False)
    folder = f"{shared_dir(spark)}/household/{outputs.new_run_id()}"
    outputs.write_committed(hh.household_etl(_txn(spark, data_dir)).orderBy(HH), folder, "household_features_raw")
    return outputs.read_committed(spark, folder, "household_features_raw")


def household_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per household."""
    return hh.household_rfm(_txn(spark, data_dir))


def price_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount share of sales per household."""
    return hh.price_sensitivity(_txn(spark, data_dir))


def household_department_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and lines per household and department."""
    return dep.household_department_spend(_enriched(spark, data_dir))


def top_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight departments with the largest total spend."""
    return dep.top_departments(_enriched(spark, data_dir))


def department_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household spend shares in the top departments, long form."""
    return dep.department_share(_enriched(spark, data_dir))


def department_column_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department labels with their feature-column names."""
    return dep.department_column_names(_t(spark, data_dir, "product"))


def campaign_coupon_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns received, coupons redeemed and their ratio per household."""
    return hh.campaign_coupon_response(_txn(spark, data_dir), _t(spark, data_dir, "campaign_table"),
                                       _t(spark, data_dir, "coupon_redempt"))


def promo_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and mailer exposure rates of promotion-matched lines."""
    return hh.promo_exposure(_txn(spark, data_dir), _t(spark, data_dir, "causal_data"))


def demographic_onehot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot demographic flags per household and answer level."""
    return demo.demographic_onehot(hh.households(_txn(spark, data_dir)),
                                   _t(spark, data_dir, "hh_demographic"))


def feature_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview statistics of the six basic household measures."""
    return hh.feature_summary_stats(hh.household_etl(_txn(spark, data_dir)), hh.ETL_MEASURES)


def late_transaction_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving rows per week."""
    return hh.late_transaction_audit(_txn(spark, data_dir))


def approx_product_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return hh.approx_product_buyers(_txn(spark, data_dir))


def approx_weekly_active_households_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active households and baskets per week."""
    return hh.approx_weekly_active_households(_txn(spark, data_dir))


def basket_product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most over-proportionally bought together with each product."""
    return baskets.basket_product_affinity(_txn(spark, data_dir))


# --------------------------------------------------------------------------- campaigns

def coupon_campaign_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions and product sales before and during the campaign, per coupon."""
    return coupons.coupon_campaign_sales(*(_t(spark, data_dir, name) for name in (
        "coupon", "coupon_redempt", "campaign_desc", "transaction_data")))


def campaign_window_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household x campaign panel with exposure and in-window spend."""
    return per.campaign_window_spend(_txn(spark, data_dir), _t(spark, data_dir, "campaign_table"),
                                     _t(spark, data_dir, "campaign_desc"))


def campaign_reach_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and coupon redemption per campaign."""
    return per.campaign_reach_summary(_t(spark, data_dir, "campaign_table"),
                                      _t(spark, data_dir, "campaign_desc"),
                                      _t(spark, data_dir, "coupon_redempt"))


# --------------------------------------------------------------------------- clustering on basic measures

def basic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six basic household measures, written once for repeated model fits."""
    return checkpointed(hh.household_etl(_txn(spark, data_dir)))


def feature_standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value and z-score of each basic measure per household."""
    return cl.standardized_long(basic_measures(spark, data_dir), hh.ETL_MEASURES)


def _basic_z(spark, data_dir):
    return cl.standardize(basic_measures(spark, data_dir), hh.ETL_MEASURES)


def kmeans_fit_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means segments (best of ten seeded starts) on the standardised measures."""
    fit = cl.kmeans_fit(_basic_z(spark, data_dir), hh.ETL_MEASURES, k)
    return fit.labels if fit else spark.createDataFrame([], f"{HH} bigint, segment_id int")


def kmeans_k_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and squared-Euclidean silhouette for k = 4..8, chosen k marked."""
    rows = cl.kmeans_k_sweep(_basic_z(spark, data_dir), hh.ETL_MEASURES).rows
    return spark.createDataFrame(
        [(k, n, inertia, sil, "squared_euclidean", sel) for k, n, inertia, sil, sel in rows],
        "k int, n_households bigint, inertia double, silhouette double, distance string, selected boolean")


def bootstrap_sample_job(spark: SparkSession, data_dir: str, seed: int = cl.SEED) -> DataFrame:
    """A repeatable, exact-size 80 % sample of households."""
    return cl.bootstrap_sample(hh.households(_txn(spark, data_dir)), seed=seed)


def bootstrap_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of k-means refits on ten 80 % samples with the full fit."""
    z = _basic_z(spark, data_dir)
    runs = cl.bootstrap_stability(cl.kmeans_k_sweep(z, hh.ETL_MEASURES, samples=cl.bootstrap_samples(z)))
    mean = sum(r[2] for r in runs) / len(runs) if runs else None
    rows = [(r, n, a) for r, n, a in runs] + [(None, None, mean)]
    return spark.createDataFrame(rows, "run int, n_sampled bigint, ari double")


def gmm_cross_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of a Gaussian mixture (best of five starts) with the chosen k-means fit."""
    sweep = cl.kmeans_k_sweep(_basic_z(spark, data_dir), hh.ETL_MEASURES)
    rows = []
    if sweep.best:
        labels, likelihood = cl.gmm_labels(sweep.table, sweep.best.k)
        n, ari = adjusted_rand_index(labels.join(sweep.labels, HH), "segment_id", "gmm_label").first()
        rows = [(sweep.best.k, n, likelihood, ari)]
    return spark.createDataFrame(rows, "k int, n_households bigint, log_likelihood double, ari_vs_kmeans double")


def pca_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal-component coordinates per household."""
    return cl.pca_coordinates(_basic_z(spark, data_dir), hh.ETL_MEASURES)


# --------------------------------------------------------------------------- questions and answers

def _questions(spark, data_dir):
    return _t(spark, data_dir, "chat_questions")


def _answers(spark, data_dir):
    return _t(spark, data_dir, "chat_answers")


def question_segment_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment number each question names."""
    return ans.question_segment_id(_questions(spark, data_dir))


def question_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup-or-search route, ambiguity flag and segment id per question."""
    return ans.question_routing(_questions(spark, data_dir))


def answer_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers cited by each answer attempt."""
    return ans.answer_numbers(_answers(spark, data_dir))


def number_support_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each cited number is backed by its context."""
    return ans.number_support_check(_answers(spark, data_dir))


def answer_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers found, unsupported numbers and verdict per answer attempt."""
    return ans.answer_verdicts(_answers(spark, data_dir))


def final_answer_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final answer (or refusal) per question."""
    return ans.final_answer_select(_questions(spark, data_dir), _answers(spark, data_dir))


def assistant_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the analyst assistant did, per day and kind of question."""
    return ans.assistant_quality_report(_questions(spark, data_dir), _answers(spark, data_dir))


def promotion_placement_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with displays and mailers against the same stores' usual sales."""
    return placement.promotion_placement_effect(_txn(spark, data_dir), _t(spark, data_dir, "causal_data"))


def household_lapse_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every active household to stop buying; model and quality go below the session's shared folder."""
    folder = f"{shared_dir(spark)}/lapse/{outputs.new_run_id()}"
    return scoring.household_lapse_risk(spark, _txn(spark, data_dir), folder)


def household_repurchase_due_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular products of every household and when they are due again."""
    return repurchase.household_repurchase_due(_txn(spark, data_dir))


def repeated_question_reuse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated questions pointed at the first one whose answer they reuse."""
    return ans.repeated_question_reuse(_questions(spark, data_dir))


def prompt_context_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt text of each logged answer attempt."""
    return ans.prompt_context_build(_questions(spark, data_dir), _answers(spark, data_dir))


def conversation_history_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior-conversation block of each question."""
    qs = _questions(spark, data_dir)
    final = ans.final_answer_select(qs, _answers(spark, data_dir))
    return ans.conversation_history_block(qs, final)


def eval_case_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run and case: overlap, forbidden numbers, support, pass."""
    return ans.eval_case_scoring(_t(spark, data_dir, "eval_cases"), _t(spark, data_dir, "eval_runs"))


def eval_pass_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass counts and rate per evaluation run."""
    return ans.eval_pass_rate(eval_case_scoring_job(spark, data_dir))


def card_text_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted term vectors of the cards seen in answer contexts."""
    return ret.card_text_vectors(_answers(spark, data_dir))


def nearest_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most similar cards per distinct question."""
    return ret.nearest_cards(_questions(spark, data_dir), _answers(spark, data_dir))
