"""Registry of jobs, streams and reports. Each entry takes (spark, data_dir) and returns a DataFrame."""

from claimtally.jobs import close
from claimtally.jobs.commission import cycles, end_to_end, history
from claimtally.jobs.intake import feeds, rulebook
from claimtally.jobs.ownership import assignment, upkeep
from claimtally.jobs.summaries import monthly
from claimtally.models import forecast, gaming, kept_promises, segments
from claimtally.plans.audit import integrity, trail
from claimtally.plans.commission import earnings, factors, review
from claimtally.plans.matching import claims, diagnostics, scenarios
from claimtally.plans.payments import profiles
from claimtally.plans.promises import keeping
from claimtally.streaming import incidents, ownership, payments, promises

JOBS = (
    close.close_books,
    rulebook.install_rulebook,
    rulebook.vet_rulebook,
    rulebook.register_unmapped_methods,
    feeds.load_promises,
    feeds.load_payments,
    feeds.log_failed_batches,
    assignment.assign_ownership,
    assignment.record_ownership_changes,
    assignment.stamp_payments,
    assignment.retry_failed_promises,
    assignment.catch_up_late_payments,
    upkeep.rescore_ownership,
    upkeep.backfill_missing_history,
    upkeep.ownership_periods,
    cycles.daily_commission,
    cycles.commission_backfill,
    cycles.configured_commission,
    end_to_end.promises_to_commission,
    end_to_end.rerun_commission_cycles,
    end_to_end.commission_adjustments,
    history.commission_history,
    monthly.agent_monthly_statement,
    monthly.approx_paying_matters,
    kept_promises.promise_kept_model,
)

STREAMS = (
    ownership.stream_ownership,
    ownership.stream_payment_claims,
    ownership.stream_current_owners,
    promises.stream_promise_intake,
    promises.stream_promise_outcomes,
    payments.stream_first_payments,
    payments.stream_commission_totals,
    incidents.stream_error_incidents,
)

REPORTS = (
    claims.eligible_matters,
    claims.promise_categories,
    claims.promise_payment_window,
    claims.payment_baseline,
    claims.match_candidates,
    claims.rank_candidates,
    claims.winning_claims,
    diagnostics.match_trace,
    diagnostics.match_failures,
    diagnostics.unclaimed_payments,
    diagnostics.contested_payments,
    diagnostics.rule_usage,
    diagnostics.rule_band_gaps,
    diagnostics.unmapped_method_suggestions,
    scenarios.dated_rule_impact,
    scenarios.batch_order_drift,
    scenarios.matching_sensitivity,
    scenarios.one_to_one_matching,
    factors.first_payment_flag,
    factors.rate_as_of,
    factors.balance_capped_payments,
    factors.rate_coverage_gaps,
    earnings.client_commission_rollup,
    earnings.agent_leaderboard,
    earnings.commission_what_if,
    earnings.agent_rolling_collections,
    review.commission_exceptions,
    review.missed_cycle_payments,
    review.reversal_clawbacks,
    review.commission_audit_sample,
    history.commission_changes,
    integrity.check_constraints,
    integrity.check_references,
    integrity.reconcile_stamps,
    integrity.double_posted_payments,
    integrity.error_log_summary,
    trail.verify_history,
    trail.ownership_as_of,
    trail.ownership_transfers,
    trail.agent_dispute_groups,
    keeping.promise_kept_rates,
    keeping.open_promises,
    keeping.broken_promise_streaks,
    keeping.promise_renewal_chains,
    keeping.approx_time_to_pay,
    profiles.activation_cohorts,
    profiles.approx_payment_quantiles,
    profiles.heavy_matters,
    forecast.collections_forecast,
    segments.matter_segments,
    gaming.agent_gaming_scores,
)

QUERIES = {query.__name__: query for query in (*JOBS, *STREAMS, *REPORTS)}
