"""Every batch job by name, for the command line: ``python -m murmur <job> <data_dir>``."""

from __future__ import annotations

from murmur.plans import accounts, alerts, approx, backfill, deletes, delivery, health, launch, learn, messages, models, rolling, sentences, store, threads, trends

JOBS = {
    # Messages and feed health
    "message_status": messages.message_status,
    "message_status_counts": messages.message_status_counts,
    "message_ingest": messages.message_ingest,
    "message_quarantine": messages.message_quarantine,
    "message_key_profile": messages.message_key_profile,
    "english_posts": messages.english_posts,
    "deduplicated_messages": messages.deduplicated_messages,
    "arrival_lateness": messages.arrival_lateness,
    "utc_offset_post_counts": messages.utc_offset_post_counts,
    "idle_minutes": rolling.idle_minutes,
    "hourly_status_counts": health.hourly_status_counts,
    "late_post_share_windows": health.late_post_share_windows,
    # Sentences, scores and tallies
    "post_sentences": sentences.post_sentences,
    "eligible_sentences": sentences.eligible_sentences,
    "sentence_drop_reasons": sentences.sentence_drop_reasons,
    "sentence_tokens": sentences.sentence_tokens,
    "sentence_scores": sentences.sentence_scores,
    "post_tallies": sentences.post_tallies,
    "post_tallies_folded": sentences.post_tallies_folded,
    "format_tally": sentences.format_tally,
    "term_frequencies": sentences.term_frequencies,
    "lexicon_coverage": sentences.lexicon_coverage,
    "unmatched_terms": sentences.unmatched_terms,
    # Rolling windows
    "rolling_post_counts": rolling.rolling_post_counts,
    "rolling_sentiment": rolling.rolling_sentiment,
    "rolling_sentiment_folded": rolling.rolling_sentiment_folded,
    "configurable_window_counts": rolling.configurable_window_counts,
    "moving_day_sentiment": rolling.moving_day_sentiment,
    "sentiment_alerts": alerts.sentiment_alerts,
    "minute_totals": rolling.minute_totals,
    "window_rollup": rolling.window_rollup,
    "window_first_post": rolling.window_first_post,
    "distinct_post_counts": rolling.distinct_post_counts,
    "event_time_post_counts": rolling.event_time_post_counts,
    "language_mix_windows": rolling.language_mix_windows,
    "utc_offset_sentiment": rolling.utc_offset_sentiment,
    "drop_reason_windows": rolling.drop_reason_windows,
    "window_busiest_account": rolling.window_busiest_account,
    "hourly_sentiment": rolling.hourly_sentiment,
    "hourly_distinct_accounts": rolling.hourly_distinct_accounts,
    "sentiment_share": rolling.sentiment_share,
    "sentiment_change": rolling.sentiment_change,
    "result_documents": rolling.result_documents,
    "legacy_result_documents": rolling.legacy_result_documents,
    "daily_window_report": backfill.daily_window_report,
    # Accounts
    "account_sentiment": accounts.account_sentiment,
    "top_accounts": accounts.top_accounts,
    # Delete notices and the post archive
    "deleted_post_matches": deletes.deleted_post_matches,
    "rolling_counts_net_of_deletes": deletes.rolling_counts_net_of_deletes,
    "post_archive_upsert": deletes.post_archive_upsert,
    "compliance_purge": deletes.compliance_purge,
    "thread_sentiment": threads.thread_sentiment,
    # Result store
    "stored_window_dedup": store.stored_window_dedup,
    "stored_window_gaps": store.stored_window_gaps,
    "stored_window_drift": store.stored_window_drift,
    "window_documents_upsert": store.window_documents_upsert,
    "validate_sink_args": launch.validate_sink_args,
    "store_delivery": delivery.store_delivery,
    # What is talked about
    "trending_terms": trends.trending_terms,
    "mention_sentiment": trends.mention_sentiment,
    # Estimates
    "approx_distinct_accounts": approx.approx_distinct_accounts,
    "approx_top_terms": approx.approx_top_terms,
    "approx_score_quantiles": approx.approx_score_quantiles,
    # Models and labels
    "model_sentiment": models.model_sentiment,
    "model_rolling_sentiment": models.model_rolling_sentiment,
    "lexicon_label_agreement": learn.lexicon_label_agreement,
    "term_weight_fit": learn.term_weight_fit,
    "negation_aware_scores": learn.negation_aware_scores,
    "spread_term_weights": learn.spread_term_weights,
    "train_sentiment_classifier": learn.train_sentiment_classifier,
}
