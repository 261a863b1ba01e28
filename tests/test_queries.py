"""Every query with a reference SQL statement, compared on the sf0.01 tables and on the odd-rows tables."""

import pytest

from compare import assert_frames_match, duck
from weekwise.plans import athletes, bikes, dogs, grocery, life, lockers, ports, profiles, sales, survey
from weekwise.streaming import bikes as bike_stream
from weekwise.streaming import dogs as dog_stream
from weekwise.streaming import lockers as locker_stream
from weekwise.streaming import ports as port_stream
from weekwise.streaming import sales as sales_stream

CASES = {
    "athlete_clean": (athletes.athlete_clean, athletes.ATHLETE_CLEAN_SQL),
    "athlete_top5_per_league": (athletes.top5_per_league, athletes.TOP5_PER_LEAGUE_SQL),
    "athlete_top5_season_series": (athletes.top5_season_series, athletes.TOP5_SEASON_SERIES_SQL),
    "athlete_repeat_top10": (athletes.repeat_top10, athletes.REPEAT_TOP10_SQL),
    "athlete_median_rank_by_decade": (athletes.median_rank_by_decade, athletes.MEDIAN_RANK_BY_DECADE_SQL),
    "grocery_category_means": (grocery.category_means, grocery.CATEGORY_MEANS_SQL),
    "grocery_similar_products": (grocery.similar_products, grocery.SIMILAR_PRODUCTS_SQL),
    "grocery_nutrition_flags": (grocery.nutrition_flags, grocery.NUTRITION_FLAGS_SQL),
    "grocery_median_price_shift": (grocery.median_price_shift, grocery.MEDIAN_PRICE_SHIFT_SQL),
    "grocery_price_five_number": (grocery.price_five_number, grocery.PRICE_FIVE_NUMBER_SQL),
    "dog_clean_cache": (dogs.dog_clean_cache, dogs.DOG_CLEAN_SQL),
    "dog_quarantine": (dogs.dog_quarantine, dogs.DOG_QUARANTINE_SQL),
    "dog_selection_summary": (dogs.selection_summary, dogs.SELECTION_SUMMARY_SQL),
    "dog_monthly_postings": (dogs.monthly_postings, dogs.MONTHLY_POSTINGS_SQL),
    "dog_top_names": (dogs.top_names, dogs.TOP_NAMES_SQL),
    "dog_state_counts": (dogs.state_counts, dogs.STATE_COUNTS_SQL),
    "dog_org_size_histogram": (dogs.org_size_histogram, dogs.ORG_SIZE_HISTOGRAM_SQL),
    "dog_column_profile": (dogs.column_profile, dogs.COLUMN_PROFILE_SQL),
    "dog_domain_violations": (dogs.domain_report, dogs.DOMAIN_VIOLATIONS_SQL),
    "dog_breed_counts": (dogs.breed_counts, dogs.BREED_COUNTS_SQL),
    "bike_clean_cache": (bikes.bike_clean_cache, bikes.BIKE_DAILY_SQL),
    "bike_daily_totals": (bikes.daily_totals, bikes.DAILY_TOTALS_SQL),
    "bike_counter_totals": (bikes.counter_totals, bikes.COUNTER_TOTALS_SQL),
    "bike_map_centre": (bikes.map_centre, bikes.MAP_CENTRE_SQL),
    "bike_period_mean": (bikes.period_mean, bikes.PERIOD_MEAN_SQL),
    "bike_counter_lookup": (bikes.counter_lookup, bikes.COUNTER_LOOKUP_SQL),
    "locker_clean_cache": (lockers.locker_clean_cache, lockers.LOCKER_CLEAN_SQL),
    "locker_monthly_by_borough": (lockers.monthly_by_borough, lockers.MONTHLY_BY_BOROUGH_SQL),
    "locker_map_by_address": (lockers.map_by_address, lockers.MAP_BY_ADDRESS_SQL),
    "locker_size_histogram": (lockers.size_histogram, lockers.SIZE_HISTOGRAM_SQL),
    "locker_cumulative_timeline": (lockers.cumulative_timeline, lockers.CUMULATIVE_TIMELINE_SQL),
    "locker_weekday_profile": (lockers.weekday_profile, lockers.WEEKDAY_PROFILE_SQL),
    "locker_yearly_projection": (lockers.yearly_projection, lockers.YEARLY_PROJECTION_SQL),
    "port_clean_cache": (ports.port_clean_cache, ports.PORT_CLEAN_SQL),
    "port_top10_series": (ports.top10_series, ports.TOP10_SERIES_SQL),
    "port_entries_by_border_month": (ports.entries_by_border_month, ports.ENTRIES_BY_BORDER_MONTH_SQL),
    "port_top_bottom_ports": (ports.top_bottom_ports, ports.TOP_BOTTOM_PORTS_SQL),
    "port_map_centre": (ports.map_centre, ports.MAP_CENTRE_SQL),
    "port_measure_year_pivot": (ports.measure_year_pivot, ports.MEASURE_YEAR_PIVOT_SQL),
    "port_yearly_change": (ports.yearly_change, ports.YEARLY_CHANGE_SQL),
    "port_code_consistency": (ports.code_consistency, ports.CODE_CONSISTENCY_SQL),
    "port_clean_control_totals": (ports.clean_control_totals, ports.CLEAN_CONTROL_TOTALS_SQL),
    "port_state_summary": (ports.state_summary, ports.STATE_SUMMARY_SQL),
    "sales_clean": (sales.sales_clean, sales.SALES_CLEAN_SQL),
    "sales_month_year_pivot": (sales.month_year_pivot, sales.MONTH_YEAR_PIVOT_SQL),
    "sales_histogram": (sales.sales_histogram, sales.SALES_HISTOGRAM_SQL),
    "sales_monthly_vs_mean": (sales.monthly_vs_mean, sales.MONTHLY_VS_MEAN_SQL),
    "sales_cumulative_by_country": (sales.cumulative_by_country, sales.CUMULATIVE_BY_COUNTRY_SQL),
    "sales_cumulative_by_segment": (sales.cumulative_by_segment, sales.CUMULATIVE_BY_SEGMENT_SQL),
    "sales_country_totals": (sales.country_totals, sales.COUNTRY_TOTALS_SQL),
    "sales_country_share_by_year": (sales.country_share_by_year, sales.COUNTRY_SHARE_BY_YEAR_SQL),
    "sales_median_by_country": (sales.median_by_country, sales.MEDIAN_BY_COUNTRY_SQL),
    "sales_segment_country_grid": (sales.segment_country_grid, sales.SEGMENT_COUNTRY_GRID_SQL),
    "sales_top_products_per_subcategory": (sales.top_products_per_subcategory, sales.TOP_PRODUCTS_PER_SUBCATEGORY_SQL),
    "locker_repeated_reservations": (lockers.repeated_reservations, lockers.REPEATED_RESERVATIONS_SQL),
    "port_ports_per_state": (ports.ports_per_state, ports.PORTS_PER_STATE_SQL),
    "life_expectancy_cache": (life.life_expectancy_cache, life.LIFE_SERIES_SQL),
    "life_linear_trend": (life.linear_trend, life.LINEAR_TREND_SQL),
    "life_regional_medians": (life.regional_medians, life.REGIONAL_MEDIANS_SQL),
    "life_rank_series": (life.rank_series, life.RANK_SERIES_SQL),
    "life_normalised_series": (life.normalised_series, life.NORMALISED_SERIES_SQL),
    "life_decade_distribution": (life.decade_distribution, life.DECADE_DISTRIBUTION_SQL),
    "life_mean_gain_top_bottom": (life.mean_gain_top_bottom, life.MEAN_GAIN_TOP_BOTTOM_SQL),
    "survey_clean_long": (survey.survey_clean_long, survey.SURVEY_LONG_SQL),
    "survey_option_pareto": (survey.option_pareto, survey.OPTION_PARETO_SQL),
    "survey_gender_barbell": (survey.gender_barbell, survey.GENDER_BARBELL_SQL),
    "survey_multi_choice_stats": (survey.multi_choice_stats, survey.MULTI_CHOICE_STATS_SQL),
    "survey_question_stats": (survey.question_stats, survey.QUESTION_STATS_SQL),
    "survey_experience_histogram": (survey.experience_histogram, survey.EXPERIENCE_HISTOGRAM_SQL),
    "survey_country_counts": (survey.country_counts, survey.COUNTRY_COUNTS_SQL),
    "survey_single_choice_stats": (survey.single_choice_stats, survey.SINGLE_CHOICE_STATS_SQL),
    "survey_matrix_stats": (survey.matrix_stats, survey.MATRIX_STATS_SQL),
    "survey_mask_subset": (survey.mask_subset, survey.MASK_SUBSET_SQL),
    "table_null_profile": (profiles.table_null_profile, profiles.NULL_PROFILE_DOGS_SQL),
    "table_describe": (profiles.table_describe, profiles.DESCRIBE_GROCERY_SQL),
    "country_key_differences": (profiles.country_key_differences, profiles.COUNTRY_KEY_DIFFERENCES_SQL),
    "life_female_male_gap": (life.female_male_gap, life.FEMALE_MALE_GAP_SQL),
    "port_measure_share_by_border": (ports.measure_share_by_border, ports.MEASURE_SHARE_BY_BORDER_SQL),
    "sales_weekly_running_mean": (sales.weekly_running_mean, sales.WEEKLY_RUNNING_MEAN_SQL),
    "survey_weighted_crosstab": (survey.weighted_crosstab, survey.WEIGHTED_CROSSTAB_SQL),
    "locker_stream_daily_counts": (locker_stream.daily_counts, lockers.STREAM_DAILY_COUNTS_SQL),
    "locker_stream_dedupe": (locker_stream.dedupe, lockers.STREAM_DEDUPE_SQL),
    "locker_stream_running_by_locker": (locker_stream.running_by_locker, lockers.STREAM_RUNNING_BY_LOCKER_SQL),
    "sales_stream_enriched": (sales_stream.enriched_lines, sales.SALES_CLEAN_SQL),
    "port_stream_clean_to_parquet": (port_stream.clean_to_parquet, ports.PORT_STREAM_ROWS_SQL),
    "bike_stream_hourly_totals": (bike_stream.hourly_totals, bikes.STREAM_HOURLY_TOTALS_SQL),
    "port_border_monthly_share": (ports.border_monthly_share, ports.BORDER_MONTHLY_SHARE_SQL),
    "port_map_points": (ports.map_points, ports.MAP_POINTS_SQL),
    "port_weighted_load_by_decade": (ports.weighted_load_by_decade, ports.WEIGHTED_LOAD_BY_DECADE_SQL),
    "dog_care_by_requirements_met": (dogs.care_by_requirements_met, dogs.CARE_BY_REQUIREMENTS_MET_SQL),
    "dog_days_to_adoption": (dogs.days_to_adoption, dogs.DAYS_TO_ADOPTION_SQL),
    "dog_stray_outcomes_by_breed": (dogs.stray_outcomes_by_breed, dogs.STRAY_OUTCOMES_BY_BREED_SQL),
    "locker_box_utilisation": (lockers.box_utilisation, lockers.BOX_UTILISATION_SQL),
    "country_near_matches": (profiles.country_near_matches, profiles.COUNTRY_NEAR_MATCHES_SQL),
    "life_balanced_trend": (life.balanced_trend, life.BALANCED_TREND_SQL),
    "dog_stream_current_status": (dog_stream.current_status, dog_stream.CURRENT_STATUS_SQL),
    "dog_stream_monthly_outcomes": (dog_stream.monthly_outcomes, dog_stream.MONTHLY_OUTCOMES_SQL),
    "survey_satisfaction_by_assistant": (survey.satisfaction_by_assistant, survey.SATISFACTION_BY_ASSISTANT_SQL),
    "port_peak_gap_top10": (ports.peak_gap_top10, ports.PEAK_GAP_TOP10_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf, name):
    fn, sql = CASES[name]
    assert_frames_match(fn(spark, sf), duck(sf, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_frames_match(fn(spark, odd_dir), duck(odd_dir, sql))
