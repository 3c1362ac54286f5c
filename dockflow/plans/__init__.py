"""Query plans: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the landed tables (station_feed, weather_feed,
station_responses, weather_responses, availability_log) as Parquet.
"""
