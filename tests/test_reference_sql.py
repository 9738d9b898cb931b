"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same
from tablelens.jobs import accounts as A
from tablelens.jobs import events as E
from tablelens.jobs import reports as P

CASES = [
    (A.numeric_stats, A.NUMERIC_STATS_SQL), (A.shape_stats, A.SHAPE_STATS_SQL), (A.iqr_outliers, A.IQR_OUTLIERS_SQL),
    (A.box_stats, A.BOX_STATS_SQL), (A.categorical_summary, A.CATEGORICAL_SUMMARY_SQL),
    (A.value_counts, A.VALUE_COUNTS_SQL), (A.stacked_means, A.STACKED_MEANS_SQL), (A.crosstab_top, A.CROSSTAB_TOP_SQL),
    (A.correlation_matrix, A.CORRELATION_MATRIX_SQL), (A.duplicate_rows, A.DUPLICATE_ROWS_SQL), (A.preview, A.PREVIEW_SQL),
    (A.complete_cases, A.COMPLETE_CASES_SQL), (A.coerce_numeric, A.COERCE_NUMERIC_SQL),
    (A.scatter_matrix, A.SCATTER_MATRIX_SQL), (A.facet_sample, A.FACET_SAMPLE_SQL),
    (A.column_summary, A.COLUMN_SUMMARY_SQL), (A.missing_ranking, A.MISSING_RANKING_SQL), (A.overview, A.OVERVIEW_SQL),
    (A.histogram, A.HISTOGRAM_SQL), (A.category_bars, A.CATEGORY_BARS_SQL), (A.high_correlations, A.HIGH_CORRELATIONS_SQL),
    (A.outlier_rows, A.OUTLIER_ROWS_SQL), (A.bubble_points, A.BUBBLE_POINTS_SQL), (A.scatter_points, A.SCATTER_POINTS_SQL),
    (A.pair_trends, A.PAIR_TRENDS_SQL), (A.facet_trends, A.FACET_TRENDS_SQL), (A.minmax_scale, A.MINMAX_SCALE_SQL),
    (A.missing_matrix, A.MISSING_MATRIX_SQL), (A.sankey_nodes, A.SANKEY_NODES_SQL), (A.sankey_links, A.SANKEY_LINKS_SQL),
    (A.quality_report, A.QUALITY_REPORT_SQL),
    (E.group_means, E.GROUP_MEANS_SQL), (E.group_counts, E.GROUP_COUNTS_SQL), (E.row_index, E.ROW_INDEX_SQL),
    (E.category_shares, E.CATEGORY_SHARES_SQL), (E.pareto, E.PARETO_SQL), (E.waterfall, E.WATERFALL_SQL),
    (E.heatmap, E.HEATMAP_SQL), (E.trend_series, E.TREND_SERIES_SQL), (E.trend_kpis, E.TREND_KPIS_SQL),
    (E.labeled_points, E.LABELED_POINTS_SQL), (E.sample_rows, E.SAMPLE_ROWS_SQL), (E.event_replays, E.EVENT_REPLAYS_SQL),
    (E.ingest_delay_buckets, E.INGEST_DELAY_BUCKETS_SQL), (E.events_correlations, E.EVENTS_CORRELATIONS_SQL),
    (E.events_column_summary, E.EVENTS_COLUMN_SUMMARY_SQL), (E.missing_matrix, E.MISSING_MATRIX_SQL),
    (E.monthly_drift, E.MONTHLY_DRIFT_SQL), (P.account_activity_report, P.ACCOUNT_ACTIVITY_SQL),
    (E.account_trends, E.ACCOUNT_TRENDS_SQL), (P.trend_page, P.TREND_PAGE_SQL), (P.churn_drivers, P.CHURN_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = os.path.join(data_root, folder)
    assert_same(job(spark, data), data, sql)
