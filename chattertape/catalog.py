"""Registry of built-in jobs by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from chattertape.plans.ingest import captures, extract, hourly
from chattertape.plans.ingest import loads as ingest_loads
from chattertape.plans.ingest import preview, upkeep
from chattertape.plans.learning import engagement, segments
from chattertape.plans.learning import sentiment as learning_sentiment
from chattertape.plans.learning import tickers, topics
from chattertape.plans.models import (
    build,
    incremental,
    publishing,
    purge,
    refresh,
    tables,
    upsert,
)
from chattertape.plans.quality import checks, monitoring, reconcile
from chattertape.plans.reports import dashboard, estimates, lifecycle, network, prices
from chattertape.plans.reports import sentiment as reports_sentiment
from chattertape.plans.reports import symbols, trends
from chattertape.plans.steps import extraction, modelling, storage
from chattertape.streaming import alerts, ingest, listings
from chattertape.streaming import loads as streaming_loads
from chattertape.streaming import mart

_JOBS = (
    # Ingest
    captures.scan_captures,
    captures.quarantine_captures,
    captures.source_failures,
    extract.extract_posts,
    extract.ingest_funnel,
    hourly.ingest_listings,
    hourly.ingest_captures,
    hourly.land_new_records,
    hourly.ingest_restart,
    ingest_loads.read_landing,
    ingest_loads.recompress_landing,
    ingest_loads.load_landing_to_raw,
    ingest_loads.load_latest_batch,
    ingest_loads.export_record_json,
    preview.stage_counts,
    preview.validate_listings,
    preview.cap_coverage,
    upkeep.merge_manifest,
    upkeep.compact_batches,
    # Models
    build.build_models,
    build.check_staged_posts,
    build.rebuild_from_batches,
    incremental.incremental_mart_refresh,
    publishing.publish_models,
    publishing.warehouse_catalog,
    purge.purge_removed_posts,
    refresh.hourly_refresh,
    tables.stage_posts,
    tables.stage_tickers,
    tables.stock_mentions,
    tables.listed_symbol_mentions,
    upsert.upsert_staged_posts,
    # Quality
    checks.validate_batches,
    checks.check_not_null,
    checks.check_unique,
    checks.check_engagement_range,
    checks.check_field_types,
    checks.check_ticker_format,
    checks.check_accepted_labels,
    monitoring.profile_raw_posts,
    monitoring.volume_anomalies,
    monitoring.arrival_delays,
    monitoring.mart_restatements,
    monitoring.forum_fetch_gaps,
    reconcile.reconcile_manifest,
    reconcile.reconcile_raw_table,
    # Reports
    dashboard.daily_mentions,
    dashboard.top_tickers,
    dashboard.sentiment_vs_price,
    dashboard.top_posts,
    estimates.approx_ticker_reach,
    estimates.approx_engagement_quantiles,
    estimates.approx_heavy_tickers,
    lifecycle.post_edit_history,
    lifecycle.engagement_velocity,
    lifecycle.listing_spells,
    network.symbol_comentions,
    network.symbol_baskets,
    network.symbol_groups,
    network.symbol_influence,
    prices.mentions_with_last_close,
    prices.sentiment_return_correlation,
    reports_sentiment.post_sentiment,
    reports_sentiment.forum_sentiment_rollup,
    symbols.top_posts_per_symbol,
    symbols.daily_symbol_leaders,
    symbols.company_name_mentions,
    symbols.unlisted_cashtags,
    symbols.sector_weekly_sentiment,
    trends.rolling_ticker_sentiment,
    trends.mention_spikes,
    # Learning
    engagement.predict_peak_engagement,
    segments.forum_segments,
    learning_sentiment.lexicon_confusion,
    learning_sentiment.learn_sentiment_words,
    learning_sentiment.learn_post_sentiment,
    learning_sentiment.learned_sentiment_mart,
    tickers.learn_ticker_recognition,
    topics.discussion_topics,
    # Streaming
    ingest.stream_ingest,
    ingest.stream_hourly_refresh,
    listings.stream_dedup,
    listings.stream_trending_symbols,
    listings.stream_post_tracker,
    streaming_loads.stream_load_landing,
    streaming_loads.stream_parse_captures,
    mart.stream_mart,
    alerts.stream_failure_alerts,
    # Steps
    extraction.ingest_partition,
    extraction.select_sources,
    extraction.limit_per_source,
    extraction.with_engagement,
    extraction.drop_stickied,
    extraction.filter_engagement,
    extraction.permalink_url,
    extraction.shape_records,
    extraction.dedup_first,
    extraction.exclude_landed,
    modelling.cast_posts,
    modelling.dedup_latest,
    modelling.fill_text,
    modelling.epoch_to_timestamp,
    modelling.epoch_to_date,
    modelling.post_text,
    modelling.fold_case,
    modelling.contains_word,
    modelling.sentiment_label,
    modelling.sentiment_score,
    modelling.extract_tickers,
    modelling.explode_tickers,
    modelling.project_model,
    modelling.mention_count,
    modelling.avg_sentiment,
    modelling.total_engagement,
    storage.scan_table,
    storage.scan_listings,
    storage.union_sources,
    storage.load_json,
    storage.ensure_raw_table,
    storage.read_manifest,
    storage.write_manifest,
    storage.sort_manifest,
)

JOBS = {job.__name__: job for job in _JOBS}
