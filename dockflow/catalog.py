"""Names of the batch plans, for the command line and the tests."""

from __future__ import annotations

from dockflow.plans import analytics, approx, city, feeds, models, responses, riders, silences

PLANS = {
    "decode_station": feeds.decode_station_messages,
    "decode_weather": feeds.decode_weather_messages,
    "filter_commune": feeds.paris_stations,
    "bikes_by_window": feeds.bikes_by_window,
    "tumbling_bikes": feeds.tumbling_bikes,
    "local_day_bikes": feeds.local_day_bikes,
    "weather_by_window": feeds.weather_by_window,
    "weather_by_window_labelled": feeds.weather_by_window_labelled,
    "window_assignment": feeds.window_assignment,
    "time_labels": feeds.time_labels,
    "join_exact_time": feeds.join_exact_time,
    "bikes_weather_by_window": feeds.bikes_weather_by_window,
    "bikes_weather_by_window_keyed": feeds.bikes_weather_by_window_keyed,
    "encode_station_messages": feeds.encode_station_messages,
    "encode_weather_messages": feeds.encode_weather_messages,
    "flatten_station_records": responses.flatten_station_records,
    "flatten_weather_hours": responses.flatten_weather_hours,
    "nonempty_responses": responses.nonempty_responses,
    "refine_installed": responses.refine_installed,
    "top_records_per_response": responses.top_records_per_response,
    "pick_station_record": responses.pick_station_record,
    "pick_weather_hour": responses.pick_weather_hour,
    "publish_station_records": responses.publish_station_records,
    "publish_station_pick": responses.publish_station_pick,
    "publish_weather_hours": responses.publish_weather_hours,
    "publish_weather_pick": responses.publish_weather_pick,
    "station_facets": responses.station_facets,
    "response_quality_report": responses.response_quality_report,
    "weather_hour_gaps": responses.weather_hour_gaps,
    "station_directory_history": responses.station_directory_history,
    "dedup_station_polls": analytics.dedup_station_polls,
    "station_change_log": analytics.station_change_log,
    "station_empty_sessions": analytics.station_empty_sessions,
    "station_current_state": analytics.station_current_state,
    "stale_stations": analytics.stale_stations,
    "station_hourly_occupancy": analytics.station_hourly_occupancy,
    "empty_full_readings": analytics.empty_full_readings,
    "station_daily_summary": analytics.station_daily_summary,
    "commune_hourly_availability": analytics.commune_hourly_availability,
    "ebike_share_by_commune": analytics.ebike_share_by_commune,
    "top_stations_by_day": analytics.top_stations_by_day,
    "station_rank_per_window": analytics.station_rank_per_window,
    "invalid_station_readings": analytics.invalid_station_readings,
    "feed_lag_by_hour": analytics.feed_lag_by_hour,
    "late_message_report": analytics.late_message_report,
    "duplicate_payload_report": analytics.duplicate_payload_report,
    "topic_throughput_by_minute": analytics.topic_throughput_by_minute,
    "weather_event_time": analytics.weather_event_time,
    "hourly_bikes_with_weather": analytics.hourly_bikes_with_weather,
    "weather_hourly_series": analytics.weather_hourly_series,
    "bikes_weather_correlation": analytics.bikes_weather_correlation,
    "bikes_weather_linear_model": analytics.bikes_weather_linear_model,
    "temperature_band_availability": analytics.temperature_band_availability,
    "latest_result_per_window": analytics.latest_result_per_window,
    "log_replay_dedupe": analytics.log_replay_dedupe,
    "approx_distinct_stations_by_window": approx.approx_distinct_stations_by_window,
    "approx_bike_quantiles_by_hour": approx.approx_bike_quantiles_by_hour,
    "approx_feed_lag_quantiles": approx.approx_feed_lag_quantiles,
    "approx_top_stations": approx.approx_top_stations,
    "station_profile_clusters": models.station_profile_clusters,
    "availability_forecast_model": models.availability_forecast_model,
    "quarantined_station_readings": analytics.quarantined_station_readings,
    "sky_condition_availability": analytics.sky_condition_availability,
    "hourly_station_features": models.hourly_station_features,
    "rebalancing_hotspots": analytics.rebalancing_hotspots,
    "rain_effect_by_station": analytics.rain_effect_by_station,
    "forecast_revisions": responses.forecast_revisions,
    "hourly_city_usage": city.hourly_city_usage,
    "rolling_day_availability": city.rolling_day_availability,
    "station_area_availability": city.station_area_availability,
    "payload_field_profile": city.payload_field_profile,
    "readings_with_station_and_weather": city.readings_with_station_and_weather,
    "rebalancing_plan": city.rebalancing_plan,
    "feed_outages": silences.feed_outages,
    "distinct_stations_in_range": silences.distinct_stations_in_range,
    "station_service_time": riders.station_service_time,
    "nearest_bike_when_empty": riders.nearest_bike_when_empty,
    "usage_by_weather_factor": riders.usage_by_weather_factor,
}
