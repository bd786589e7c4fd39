"""Test that every plan expressible in SQL matches its DuckDB reference query."""

import pytest

from siltwind.plans import (
    exploration,
    exploration_sql,
    history,
    history_sql,
    laboratory,
    laboratory_sql,
    model_input_sql,
    modelling,
    modelling_sql,
    polling_sql,
    readings,
    readings_sql,
    streams,
)
from tests.support import assert_tables_equal, run_duckdb_query

SQL_BY_PLAN = {
    laboratory.scan_lab_results: laboratory_sql.ALL_RESULTS,
    laboratory.land_lab_results: laboratory_sql.LANDED_PAGES,
    laboratory.clean_samples: laboratory_sql.CLEAN_SAMPLES,
    laboratory.fetched_samples: laboratory_sql.FETCHED_SAMPLES,
    laboratory.merge_late_results: laboratory_sql.MERGED_SAMPLES,
    laboratory.results_by_scope: laboratory_sql.RESULTS_BY_SCOPE,
    laboratory.result_delays: laboratory_sql.RESULT_DELAYS,
    laboratory.distinct_sites: laboratory_sql.DISTINCT_SITES,
    laboratory.monthly_exceedance: laboratory_sql.MONTHLY_EXCEEDANCE,
    history.scan_documents: history_sql.DOCUMENT_CELLS,
    history.scan_exports: history_sql.EXPORT_CELLS,
    history.clean_history: history_sql.CLEAN_HISTORY,
    history.clean_exports: history_sql.CLEAN_EXPORTS,
    history.unfilled_history: history_sql.UNFILLED_HISTORY,
    history.daily_history: history_sql.DAILY_HISTORY,
    history.quality_report: history_sql.CELL_QUALITY,
    readings.daily_weather: readings_sql.DAILY_WEATHER,
    readings.filled_readings: readings_sql.FILLED_READINGS,
    readings.numbered_readings: readings_sql.NUMBERED_READINGS,
    readings.earliest_readings: readings_sql.EARLIEST_READINGS,
    readings.reading_days: readings_sql.READING_DAYS,
    readings.reading_gaps: readings_sql.READING_GAPS,
    readings.repair_double_loads: readings_sql.DOUBLE_LOADS,
    readings.grace_period_costs: readings_sql.GRACE_PERIOD_COSTS,
    exploration.table_profiles: exploration_sql.TABLE_PROFILES,
    exploration.site_series: exploration_sql.SITE_SERIES,
    exploration.archive_without_extremes: exploration_sql.ARCHIVE_WITHOUT_EXTREMES,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.site_correlations: exploration_sql.SITE_CORRELATIONS,
    exploration.site_trends: exploration_sql.SITE_TRENDS,
    exploration.site_trends_from_raw: exploration_sql.SITE_TRENDS_FROM_RAW,
    exploration.feature_histograms: exploration_sql.FEATURE_HISTOGRAMS,
    exploration.feature_pair_grids: exploration_sql.FEATURE_PAIR_GRIDS,
    exploration.site_pair_grids: exploration_sql.SITE_PAIR_GRIDS,
    modelling.tree_rules: modelling_sql.TREE_RULES,
    modelling.feature_roc_areas: modelling_sql.FEATURE_ROC_AREAS,
    modelling.gust_thresholds: modelling_sql.GUST_THRESHOLDS,
    modelling.neighbor_fold_scores: modelling_sql.NEIGHBOR_FOLD_SCORES,
    streams.ingested_readings: polling_sql.FIRST_DELIVERED_READINGS,
    streams.daily_weather_of_replies: polling_sql.DAILY_WEATHER_OF_REPLIES,
    streams.current_samples: laboratory_sql.CURRENT_SAMPLES,
    streams.daily_weather: readings_sql.DAILY_WEATHER,
    streams.labelled_samples: model_input_sql.TRAINING_ROWS,
    streams.current_model_input: model_input_sql.MODEL_INPUT_OF_REPLIES,
}


def plan_name(plan):
    return f"{plan.__module__.rpartition('.')[2]}.{plan.__name__}"


@pytest.mark.parametrize("data", ["medium_data", "troubled_data"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=plan_name)
def test_plan_matches_sql(spark, request, plan, data):
    data_dir = request.getfixturevalue(data)
    assert_tables_equal(
        plan(spark, data_dir), run_duckdb_query(SQL_BY_PLAN[plan], data_dir)
    )
