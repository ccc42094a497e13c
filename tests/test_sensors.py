import pytest
from pyspark.sql import functions as F

from eventide.plans import sensors as s
from tests.oracle import assert_same

CASES = [
    (s.sensor_ingest, s.SENSOR_INGEST_SQL),
    (s.sensor_union_sources, s.SENSOR_UNION_SOURCES_SQL),
    (s.sensor_running_max, s.SENSOR_RUNNING_MAX_SQL),
    (s.sensor_running_min, s.SENSOR_RUNNING_MIN_SQL),
    (s.sensor_retract_count_avg, s.SENSOR_RETRACT_COUNT_AVG_SQL),
    (s.sensor_count_avg, s.SENSOR_COUNT_AVG_SQL),
    (s.sensor_count_avg_sql, s.SENSOR_COUNT_AVG_SQL),
    (s.sensor_running_count, s.SENSOR_RUNNING_COUNT_SQL),
    (s.sensor_filter_by_id, s.SENSOR_FILTER_BY_ID_SQL),
    (s.sensor_filter_by_id_sql, s.SENSOR_FILTER_BY_ID_SQL),
    (s.sensor_connect_warnings, s.SENSOR_CONNECT_WARNINGS_SQL),
    (s.temperature_level_udf, s.TEMPERATURE_LEVEL_UDF_SQL),
    (s.sensor_level_split, s.SENSOR_LEVEL_SPLIT_SQL),
    (s.sensor_side_output_merge, s.SENSOR_SIDE_OUTPUT_MERGE_SQL),
    (s.sensor_rowtime_table, s.SENSOR_ROWTIME_TABLE_SQL),
    (s.sensor_jump_alerts, s.SENSOR_JUMP_ALERTS_SQL),
    (s.sensor_timer_echo, s.SENSOR_TIMER_ECHO_SQL),
    (s.sensor_tumbling_min, s.SENSOR_TUMBLING_MIN_SQL),
    (s.sensor_min_with_lateness, s.SENSOR_MIN_WITH_LATENESS_SQL),
    (s.sensor_late_readings, s.SENSOR_LATE_READINGS_SQL),
    (s.sensor_tumbling_count_avg, s.SENSOR_TUMBLING_COUNT_AVG_SQL),
    (s.sensor_over_rows_avg, s.SENSOR_OVER_ROWS_AVG_SQL),
    (s.sensor_sessions, s.SENSOR_SESSIONS_SQL),
    (s.sensor_processing_time_min, s.SENSOR_PROCESSING_TIME_MIN_SQL),
    (s.sensor_processing_time_sum, s.SENSOR_PROCESSING_TIME_SUM_SQL),
    (s.sensor_window_reading_counts, s.SENSOR_WINDOW_READING_COUNTS_SQL),
    (s.sensor_sliding_min, s.SENSOR_SLIDING_MIN_SQL),
    (s.sensor_count_window_min, s.SENSOR_COUNT_WINDOW_MIN_SQL),
    (s.sensor_count_window_avg, s.SENSOR_COUNT_WINDOW_AVG_SQL),
    (s.sensor_latest_by_key, s.SENSOR_LATEST_BY_KEY_SQL),
    (s.sensor_topic_payload, s.SENSOR_TOPIC_PAYLOAD_SQL),
    (s.sensor_csv_export, s.SENSOR_CSV_EXPORT_SQL),
    (s.replicate_to_shards, s.REPLICATE_TO_SHARDS_SQL),
    (s.partition_by_sensor_suffix, s.PARTITION_BY_SENSOR_SUFFIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:6] + CASES[15:24], ids=[c[0].__name__ for c in CASES[:6] + CASES[15:24]])
def test_matches_sql_statement_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)
