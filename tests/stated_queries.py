"""Built-in queries that can be expressed in SQL, each paired with its reference SQL."""

from quotelake.analytics import queries as analytics
from quotelake.analytics import sql as analytics_sql
from quotelake.maintenance import queries as maintenance
from quotelake.maintenance import sql as maintenance_sql
from quotelake.models import queries as models
from quotelake.models import sql as models_sql
from quotelake.monitoring import queries as monitoring
from quotelake.monitoring import sql as monitoring_sql
from quotelake.operators import queries as operators
from quotelake.operators import sql as operators_sql
from quotelake.plans import queries as plans
from quotelake.plans import sql as plans_sql
from quotelake.quality import queries as quality
from quotelake.quality import sql as quality_sql
from quotelake.sinks import queries as sinks
from quotelake.sinks import sql as sinks_sql
from quotelake.sources import queries as sources
from quotelake.sources import sql as sources_sql
from quotelake.streaming import queries as streaming
from quotelake.streaming import sql as streaming_sql

QUERIES_WITH_SQL = [
    (sources.scan_parquet, sources_sql.RAW_LAYER),
    (sources.scan_documents, sources_sql.TYPED_DOCUMENTS),
    (sources.export_collection, sources_sql.EXPORTED_VALUES),
    (sinks.sink_parquet, operators_sql.CLEAN_LAYER),
    (sinks.sink_save_modes, sinks_sql.ROWS_PER_SAVE_MODE),
    (sinks.sink_partition_overwrite, sinks_sql.HISTORY_WITH_DATES_REPLACED),
    (sinks.sink_documents, operators_sql.CURATED_LAYER),
    (sinks.sink_fanout, sinks_sql.ROWS_PER_SINK),
    (operators.project_schema, operators_sql.PROJECTED_QUOTES),
    (operators.parse_date, operators_sql.PARSED_DATES),
    (operators.cast_int, operators_sql.PARSED_HOURS),
    (operators.cast_float, operators_sql.PARSED_MEASURES),
    (operators.cast_decimal, operators_sql.PARSED_STRIKES),
    (operators.price_diff, operators_sql.PRICE_RANGES),
    (operators.iv_spread, operators_sql.VOLATILITY_SPREADS),
    (operators.filter_traded, operators_sql.TRADED_ROWS),
    (operators.dedupe_rows, operators_sql.CLEAN_LAYER),
    (operators.audit_load, operators_sql.NULLS_PER_COLUMN),
    (plans.ingest_clean, operators_sql.CLEAN_LAYER),
    (plans.ingest_curated, operators_sql.CURATED_LAYER),
    (plans.curate_fractional_volume, plans_sql.CURATED_WITH_FRACTIONS),
    (plans.rerun_clean_and_curated, plans_sql.ROWS_AFTER_RERUN),
    (plans.resume_clean_load, plans_sql.CLEAN_ROWS_PER_LANDING_DAY),
    (maintenance.append_new_quotes, maintenance_sql.NEW_QUOTES),
    (maintenance.upsert_latest_quotes, maintenance_sql.UPSERTED_QUOTES),
    (maintenance.merge_by_key, maintenance_sql.MERGED_DOCUMENTS),
    (
        maintenance.merge_into_curated_collection,
        maintenance_sql.MERGED_CURATED_COLLECTION,
    ),
    (maintenance.refresh_curated_dates, maintenance_sql.REFRESHED_CURATED_LAYER),
    (maintenance.compact_history, maintenance_sql.COMPACTED_HISTORY),
    (maintenance.archive_expired_quotes, maintenance_sql.STORE_PER_ROW),
    (maintenance.maintain_clean_table, maintenance_sql.MAINTAINED_STORES),
    (maintenance.roll_back_loads, maintenance_sql.CURATED_WITHOUT_BAD_LOADS),
    (maintenance.repair_quote_terms, maintenance_sql.REPAIRED_TERMS),
    (maintenance.quote_versions, maintenance_sql.VERSION_HISTORY),
    (maintenance.backfill_document_spreads, maintenance_sql.BACKFILLED_DOCUMENTS),
    (monitoring.outputs_to_rerun, monitoring_sql.UNFINISHED_OUTPUTS),
    (monitoring.job_run_statistics, monitoring_sql.RUN_STATISTICS),
    (monitoring.rejected_launches, monitoring_sql.REJECTED_REQUESTS),
    (monitoring.failure_reasons, monitoring_sql.FAILURE_CAUSES),
    (quality.quarantine_unreadable_values, quality_sql.UNPARSEABLE_VALUES),
    (quality.profile_raw_columns, quality_sql.COLUMN_PROFILES),
    (quality.float_precision_loss, quality_sql.PRECISION_LOSS),
    (quality.reconcile_layers, quality_sql.LAYER_RECONCILIATION),
    (quality.late_arrivals, quality_sql.ARRIVAL_DELAYS),
    (quality.validate_quotes, quality_sql.RULE_VIOLATIONS),
    (quality.audit_loads, quality_sql.LOAD_AUDIT),
    (quality.reconcile_documents, quality_sql.DOCUMENT_DRIFT),
    (quality.infer_document_schema, quality_sql.FIELD_PROFILES),
    (quality.missing_hours, quality_sql.SERIES_GAPS),
    (quality.index_feed_outages, quality_sql.TICK_GAPS),
    (quality.stale_quote_runs, quality_sql.STALE_BOOKS),
    (quality.volatility_outliers, quality_sql.VOLATILITY_SPIKES),
    (analytics.fill_hourly_grid, analytics_sql.HOURLY_GRID),
    (analytics.daily_contract_bars, analytics_sql.DAILY_BARS),
    (analytics.rolling_contract_activity, analytics_sql.ROLLING_ACTIVITY),
    (analytics.top_traded_contracts, analytics_sql.MOST_TRADED),
    (analytics.volume_rollup, analytics_sql.VOLUME_TOTALS),
    (analytics.spread_summary, analytics_sql.SPREADS_BY_HOUR),
    (analytics.quotes_with_index_price, analytics_sql.PRICED_QUOTES),
    (analytics.latest_chain_snapshot, analytics_sql.CURRENT_CHAINS),
    (analytics.greek_exposure, analytics_sql.GREEK_TOTALS),
    (analytics.put_call_parity, analytics_sql.IMPLIED_FORWARDS),
    (analytics.strike_arbitrage, analytics_sql.VERTICAL_ARBITRAGE),
    (analytics.max_pain, analytics_sql.MAX_PAIN_STRIKES),
    (analytics.atm_term_structure, analytics_sql.TERM_STRUCTURE),
    (analytics.delta_skew, analytics_sql.DELTA_SKEW),
    (analytics.realized_vs_implied, analytics_sql.REALIZED_AND_IMPLIED_VOLATILITY),
    (analytics.volatility_peers, analytics_sql.CORRELATED_PEERS),
    (analytics.volatility_groups, analytics_sql.CORRELATED_GROUPS),
    (analytics.heavy_underlyings, analytics_sql.DOMINANT_UNDERLYINGS),
    (analytics.shard_key_ranges, analytics_sql.SHARD_RANGES),
    (models.repair_price_curves, models_sql.REPAIRED_PRICES),
    (streaming.stream_clean_quotes, operators_sql.CLEAN_LAYER),
    (streaming.stream_curated_documents, streaming_sql.CURRENT_DOCUMENTS),
    (streaming.stream_hourly_volume, streaming_sql.HOURLY_VOLUME_TOTALS),
    (streaming.stream_trading_sessions, streaming_sql.TRADING_SESSIONS),
    (streaming.stream_volatility_alerts, streaming_sql.VOLATILITY_ALERTS),
    (streaming.stream_quotes_with_ticks, streaming_sql.QUOTES_WITH_TICK_RANGES),
    (streaming.stream_job_outcomes, streaming_sql.FINAL_JOB_OUTCOMES),
]
