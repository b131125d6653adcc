"""Registry of CLI jobs, grouped by topic."""

from ratewright.plans import cycles, housekeeping
from ratewright.plans.ingest import load, updates
from ratewright.plans.marts import (
    audits,
    experience,
    layers,
    profiles,
    quality,
    release,
    staging,
)
from ratewright.plans.pricing import (
    evaluation,
    explanations,
    lift,
    portfolio,
    scoring,
    selection,
)
from ratewright.plans.quoting import calls, requests, tiers, traffic
from ratewright.plans.training import boosted, contest, encoding, linear, samples
from ratewright.streaming import claims, deliveries, quotes

JOB_GROUPS = {
    "Whole runs": (
        cycles.files_to_checked_marts,
        cycles.retrain_and_quote,
        updates.deliveries_to_premiums,
        cycles.repair_threshold_study,
    ),
    "Loading": (
        load.ingest_policy_files,
        load.ingest_claim_files,
        load.load_raw_tables,
        load.load_csv_files,
        load.stored_raw_rows,
        load.duplicate_policy_ids,
        updates.policy_delivery_upsert,
        updates.policy_claims_refresh,
    ),
    "Modelling tables": (
        staging.stg_policies,
        staging.stg_claims,
        layers.int_policy_claims,
        layers.mart_freq_features,
        layers.mart_sev_features,
        layers.build_feature_marts,
        quality.data_quality_suite,
        release.release_marts,
        release.release_checked_marts,
    ),
    "Data reports": (
        profiles.profile_policies,
        profiles.profile_claims,
        profiles.portfolio_claim_rate,
        profiles.severity_profile,
        profiles.claim_cap_summary,
        profiles.claim_quantiles_approx,
        audits.claim_count_repair,
        audits.claim_count_mismatches,
        audits.orphan_claims,
        audits.cleaning_impact,
        experience.actual_loss_cost,
        experience.one_way_experience,
        experience.risk_flag_experience,
    ),
    "Training": (
        contest.train_frequency_models,
        contest.train_severity_models,
        samples.train_val_split,
        samples.explain_sample,
        encoding.ordinal_encoding,
        encoding.one_hot_design,
        linear.glm_frequency_fit,
        linear.glm_severity_fit,
        linear.glm_fit_summary,
        linear.glm_relativities,
        linear.glm_confidence_intervals,
        linear.glm_pure_premium,
        linear.glm_level_balance,
        linear.glm_cross_validation,
        linear.glm_factor_drop_test,
        boosted.boost_frequency,
        boosted.boost_frequency_weighted,
        boosted.boost_severity,
        boosted.boost_learning_curve,
        boosted.boost_fitted_importance,
        boosted.boost_parameter_search,
    ),
    "Pricing": (
        scoring.score_frequency,
        scoring.score_severity,
        scoring.premium_combinations,
        evaluation.frequency_model_comparison,
        evaluation.severity_model_comparison,
        evaluation.frequency_lift_deciles,
        evaluation.frequency_claim_ranking,
        evaluation.claim_count_calibration,
        evaluation.saved_trees_early_stop,
        selection.select_premium_model,
        selection.premium_histogram,
        selection.predicted_vs_actual,
        selection.premium_rmse_bootstrap,
        lift.premium_gini,
        lift.premium_double_lift,
        portfolio.premium_distribution,
        portfolio.premium_quantiles_approx,
        portfolio.premium_index_100,
        portfolio.top_premiums_by_region,
        portfolio.actual_vs_expected,
        portfolio.portfolio_risk_tiers,
        portfolio.tier_thresholds,
        portfolio.tier_migration,
        explanations.boost_contributions,
        explanations.boost_importance,
        explanations.boost_relativities,
        explanations.glm_importance,
        explanations.risk_driver_groups,
    ),
    "Quoting": (
        requests.quote_validation,
        requests.quote_features,
        requests.quote_batch,
        requests.quote_batch_summary,
        tiers.reset_tiers_and_quote,
        calls.quote_single_calls,
        calls.quote_batch_calls,
        traffic.quote_unseen_levels,
        traffic.quote_mix_drift,
        traffic.distinct_risks_approx,
    ),
    "Streams": (
        quotes.quote_stream,
        quotes.quote_stream_hourly,
        quotes.quote_stream_batch_totals,
        claims.claims_stream_totals,
        deliveries.ingest_policy_stream,
    ),
    "Housekeeping": (
        housekeeping.make_trial_data,
        housekeeping.model_info,
        housekeeping.export_models,
        housekeeping.read_table,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
