"""Job functions paired with their DuckDB reference SQL, for the comparison tests."""

from rankprep.plans import (
     bookings, details, incremental, popularity, recency, scorecard, search_stats)

WITH_SQL = {
    "detail_extract": (details.details, details.DETAIL_EXTRACT_SQL),
    "hotel_detail_views": (details.hotel_detail_views, details.HOTEL_DETAIL_VIEWS_SQL),
    "detail_log_quality": (details.detail_log_quality, details.DETAIL_LOG_QUALITY_SQL),
    "booking_extract": (bookings.booking_extract, bookings.BOOKING_EXTRACT_SQL),
    "booking_ledger": (bookings.booking_ledger, bookings.BOOKING_LEDGER_SQL),
    "hotel_confirmed_nights": (bookings.hotel_confirmed_nights, bookings.HOTEL_CONFIRMED_NIGHTS_SQL),
    "booking_popularity": (bookings.booking_popularity, bookings.BOOKING_POPULARITY_SQL),
    "city_daily_ledger": (bookings.city_daily_ledger, bookings.CITY_DAILY_LEDGER_SQL),
    "vendor_monthly_margin": (bookings.vendor_monthly_margin, bookings.VENDOR_MONTHLY_MARGIN_SQL),
    "vendor_cancellation_rate": (bookings.vendor_cancellation_rate, bookings.VENDOR_CANCELLATION_RATE_SQL),
    "booking_status_summary": (bookings.booking_status_summary, bookings.BOOKING_STATUS_SUMMARY_SQL),
    "booking_lead_time": (bookings.booking_lead_time, bookings.BOOKING_LEAD_TIME_SQL),
    "booking_quarantine": (bookings.booking_quarantine, bookings.BOOKING_QUARANTINE_SQL),
    "stays_popularity": (popularity.stays_popularity, popularity.STAYS_POPULARITY_SQL),
    "popularity_city_stats": (popularity.popularity_city_stats, popularity.POPULARITY_CITY_STATS_SQL),
    "top_popular_hotels": (popularity.top_popular_hotels, popularity.TOP_POPULAR_HOTELS_SQL),
    "recency_fixed_rate": (recency.recency_fixed_rate, recency.RECENCY_FIXED_RATE_SQL),
    "recency_anchored": (recency.recency_anchored, recency.RECENCY_ANCHORED_SQL),
    "recency_anchored_floor": (recency.recency_anchored_floor, recency.RECENCY_ANCHORED_FLOOR_SQL),
    "recency_logistic": (recency.recency_logistic, recency.RECENCY_LOGISTIC_SQL),
    "recency_logistic_horizon": (recency.recency_logistic_horizon, recency.RECENCY_LOGISTIC_HORIZON_SQL),
    "recency_piecewise": (recency.recency_piecewise, recency.RECENCY_PIECEWISE_SQL),
    "booking_age_weights": (recency.booking_age_weights, recency.BOOKING_AGE_WEIGHTS_SQL),
    "hotel_recency_scores": (recency.hotel_recency_scores, recency.HOTEL_RECENCY_SCORES_SQL),
    "hotel_recency_gmv": (recency.hotel_recency_gmv, recency.HOTEL_RECENCY_GMV_SQL),
    "city_curve_popularity": (recency.city_curve_popularity, recency.CITY_CURVE_POPULARITY_SQL),
    "recency_weighted_popularity": (recency.recency_weighted_popularity, recency.RECENCY_WEIGHTED_POPULARITY_SQL),
    "hotel_impressions": (search_stats.hotel_impressions, search_stats.HOTEL_IMPRESSIONS_SQL),
    "hotel_rank_position": (search_stats.hotel_rank_position, search_stats.HOTEL_RANK_POSITION_SQL),
    "session_depth_histogram": (search_stats.session_depth_histogram, search_stats.SESSION_DEPTH_HISTOGRAM_SQL),
    "algo_daily_usage": (search_stats.algo_daily_usage, search_stats.ALGO_DAILY_USAGE_SQL),
    "sort_order_usage": (search_stats.sort_order_usage, search_stats.SORT_ORDER_USAGE_SQL),
    "filter_usage": (search_stats.filter_usage, search_stats.FILTER_USAGE_SQL),
    "city_daily_search_volume": (search_stats.city_daily_search_volume, search_stats.CITY_DAILY_SEARCH_VOLUME_SQL),
    "search_hourly_profile": (search_stats.search_hourly_profile, search_stats.SEARCH_HOURLY_PROFILE_SQL),
    "user_session_counts": (search_stats.user_session_counts, search_stats.USER_SESSION_COUNTS_SQL),
    "session_repeat_impressions": (search_stats.session_repeat_impressions,
                                   search_stats.SESSION_REPEAT_IMPRESSIONS_SQL),
    "flavour_daily_sessions": (search_stats.flavour_daily_sessions, search_stats.FLAVOUR_DAILY_SESSIONS_SQL),
    "algo_session_depth": (search_stats.algo_session_depth, search_stats.ALGO_SESSION_DEPTH_SQL),
    "search_log_quality": (search_stats.search_log_quality, search_stats.SEARCH_LOG_QUALITY_SQL),
    "search_log_quarantine": (search_stats.search_log_quarantine, search_stats.SEARCH_LOG_QUARANTINE_SQL),
    "late_search_rows": (search_stats.late_search_rows, search_stats.LATE_SEARCH_ROWS_SQL),
    "search_sessions_incremental": (incremental.search_sessions_incremental,
                                    incremental.SEARCH_SESSIONS_INCREMENTAL_SQL),
    "booking_ledger_incremental": (incremental.booking_ledger_incremental,
                                   incremental.BOOKING_LEDGER_INCREMENTAL_SQL),
    "booking_popularity_city_stats": (bookings.booking_popularity_city_stats,
                                      bookings.BOOKING_POPULARITY_CITY_STATS_SQL),
    "hotel_scorecard": (scorecard.hotel_scorecard, scorecard.HOTEL_SCORECARD_SQL),
    "hotel_curve_scores": (recency.hotel_curve_scores, recency.HOTEL_CURVE_SCORES_SQL),
}
