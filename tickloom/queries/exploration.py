"""Exploratory queries on the panel: missing values, distributions, tails and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import nullify_non_finite
from tickloom.operators import correlation, distributions, profiling, tails
from tickloom.plans.explore import explore
from tickloom.queries import duckdb_sql as sql
from tickloom.queries.market import (
    IDENTIFIERS,
    TARGET,
    panel,
    panel_path,
    read_repartitioned_panel,
)
from tickloom.sources.schemas import FEATURES, RESPONDERS, VALUES
from tickloom.sources.scratch import scratch_path
from tickloom.spec import PANEL

_ALL_COLUMNS = (*PANEL.metadata, *VALUES)
_PLOTTED_COLUMNS = (TARGET, "weight")


def missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls, NaNs and infinities in each panel column."""
    return profiling.missing_counts(panel(spark, sf_dir))


MISSING_COUNTS_SQL = f"""
    SELECT name AS column_name, count(*) - count(x) AS n_null, count(*) FILTER (WHERE isnan(x)) AS n_nan,
           count(*) FILTER (WHERE isinf(x)) AS n_infinite, n_null + n_nan + n_infinite AS n_missing,
           n_missing / count(*) AS missing_share
    FROM {sql.unpivot("market_panel", _ALL_COLUMNS)} GROUP BY name"""


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact distinct count of each panel column."""
    return profiling.distinct_counts(read_repartitioned_panel(spark, sf_dir))


DISTINCT_COUNTS_SQL = f"WITH panel AS {sql.PANEL} " + sql.format_each(
    "SELECT '{0}' AS column_name, count(DISTINCT {0}) AS n_distinct FROM panel",
    _ALL_COLUMNS,
    " UNION ALL ",
)


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each value column."""
    return profiling.describe(panel(spark, sf_dir), VALUES)


DESCRIBE_COLUMNS_SQL = f"""
    SELECT name AS column_name, count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {sql.unpivot(sql.PANEL, VALUES)} GROUP BY name"""


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct counts and percentiles of each value column in a single scan."""
    return profiling.approximate_profile(
        read_repartitioned_panel(spark, sf_dir), VALUES
    )


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five earliest observations."""
    return nullify_non_finite(profiling.preview(panel(spark, sf_dir), PANEL.order))


PREVIEW_SQL = f"SELECT * FROM {sql.PANEL} ORDER BY date_id, time_id, row_id LIMIT 5"


def select_by_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select `row_id` and the responder columns, matched by name prefix. Only those columns are read."""
    panel_df = panel(spark, sf_dir)
    return nullify_non_finite(
        panel_df.select("row_id", *PANEL.responders(panel_df.columns))
    )


SELECT_BY_PREFIX_SQL = f"SELECT row_id, COLUMNS('^responder_') FROM {sql.PANEL}"


def target_mean_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of the target for each date."""
    return profiling.mean_by(
        panel(spark, sf_dir, "date_id", TARGET), "date_id", TARGET, "mean_target"
    )


TARGET_MEAN_BY_DATE_SQL = f"""
    SELECT date_id, count(*) AS n_rows, count(responder_6) AS n_present, avg(responder_6) AS mean_target
    FROM {sql.PANEL} GROUP BY date_id"""


def responder_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, variance, skewness and excess kurtosis of each responder."""
    return profiling.moments(panel(spark, sf_dir, *RESPONDERS), RESPONDERS)


RESPONDER_MOMENTS_SQL = f"""
    SELECT name AS column_name, count(x) AS n_present, avg(x) AS mean_value, var_samp(x) AS sample_variance,
           if(min(x) < max(x), skewness(x), NULL) AS skew, if(min(x) < max(x), kurtosis_pop(x), NULL) AS excess_kurtosis
    FROM {sql.unpivot(sql.PANEL, RESPONDERS)} GROUP BY name"""


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of each pair of value columns, using pairwise-complete observations."""
    return correlation.correlation_matrix(
        read_repartitioned_panel(spark, sf_dir), VALUES
    )


CORRELATION_MATRIX_SQL = f"""
    WITH cell AS {sql.unpivot(sql.PANEL, VALUES)}
    SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
           {sql.correlation("a.x", "b.x")} AS correlation
    FROM cell a JOIN cell b ON a.row_id = b.row_id AND a.name <= b.name GROUP BY a.name, b.name"""


def correlation_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's missing rate, mean, target correlation and correlation drift per period."""
    return correlation.correlation_drift(
        read_repartitioned_panel(spark, sf_dir), FEATURES, TARGET, PANEL.period
    )


CORRELATION_DRIFT_SQL = f"""
    WITH cell AS {sql.unpivot(sql.PANEL, FEATURES, "partition_id, responder_6 AS y")},
         whole AS (SELECT name, {sql.correlation("x", "y")} AS overall FROM cell GROUP BY name)
    SELECT partition_id, name AS feature, 1 - count(x) / count(*) AS missing_share, avg(x) AS mean_value,
           {sql.correlation("x", "y")} AS correlation, correlation - max(overall) AS drift
    FROM cell JOIN whole USING (name) GROUP BY partition_id, name"""


def lag_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the autocorrelation and lagged target correlation of each feature and responder."""
    return correlation.lag_correlations(panel(spark, sf_dir), [*FEATURES, *RESPONDERS])


_LAGS = [1, 2, 3, 7, 14, 21]
LAG_CORRELATIONS_SQL = f"""
    WITH lagged AS (SELECT name, x, y, [{sql.format_each("lag(x, {0}) OVER w", _LAGS)}] AS past
                    FROM {sql.unpivot(sql.PANEL, [*FEATURES, *RESPONDERS], f"{sql.IDS}, responder_6 AS y")}
                    WINDOW w AS (PARTITION BY symbol_id, name ORDER BY date_id, time_id, row_id))
    SELECT name AS column_name, lag_rows, count(earlier + x) AS n_pairs,
           {sql.correlation("earlier", "x")} AS autocorrelation, count(earlier + y) AS n_target_pairs,
           {sql.correlation("earlier", "y")} AS target_correlation
    FROM (SELECT name, x, y, unnest({_LAGS}) AS lag_rows, unnest(past) AS earlier FROM lagged)
    GROUP BY name, lag_rows"""


def value_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of the target and weight with 50 equal-width bins each."""
    return distributions.histograms(
        panel(spark, sf_dir, *_PLOTTED_COLUMNS), _PLOTTED_COLUMNS
    )


VALUE_HISTOGRAMS_SQL = f"""
    WITH cell AS (SELECT * FROM {sql.unpivot(sql.PANEL, _PLOTTED_COLUMNS)} WHERE x IS NOT NULL),
         span AS (SELECT name, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
                  FROM cell GROUP BY name),
         bins AS (SELECT name AS column_name, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS lower_edge,
                         lo + (bin + 1) * (hi - lo) / 50 AS upper_edge
                  FROM span, range(50) t(bin))
    SELECT bins.*, count(*) FILTER (WHERE x >= lower_edge AND (x < upper_edge OR bin = 49)) AS n_values
    FROM bins JOIN cell ON name = column_name GROUP BY ALL"""


def kernel_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute kernel density estimates of the target and weight at 200 grid points each."""
    return distributions.kernel_density(
        panel(spark, sf_dir, *_PLOTTED_COLUMNS), _PLOTTED_COLUMNS
    )


KERNEL_DENSITY_SQL = f"""
    WITH cell AS {sql.unpivot(sql.PANEL, _PLOTTED_COLUMNS)},
         span AS (SELECT name, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(x), -0.2) AS b
                  FROM cell GROUP BY name HAVING lo < hi),
         grid AS (SELECT name, b, point::INT AS point, lo + point * (hi - lo) / 199 AS grid_value
                  FROM span, range(200) t(point))
    SELECT name AS column_name, point, grid_value,
           avg(exp(-pow((grid_value - x) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
    FROM grid JOIN cell USING (name) GROUP BY ALL"""


def weight_box_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for the weight: quartiles, whiskers and outlier counts."""
    return distributions.box_summary(panel(spark, sf_dir, "weight"), "weight")


WEIGHT_BOX_SUMMARY_SQL = f"""
    WITH box AS (SELECT quantile_cont(weight, [0.25, 0.5, 0.75]) AS q, q[1] - 1.5 * (q[3] - q[1]) AS lo,
                        q[3] + 1.5 * (q[3] - q[1]) AS hi
                 FROM {sql.PANEL})
    SELECT count(weight) AS n_present, max(q[1]) AS q1, max(q[2]) AS median_value, max(q[3]) AS q3,
           least(min(weight) FILTER (WHERE weight >= lo), q1) AS lower_whisker,
           greatest(max(weight) FILTER (WHERE weight <= hi), q3) AS upper_whisker,
           count(*) FILTER (WHERE weight < lo) AS n_low, count(*) FILTER (WHERE weight > hi) AS n_high
    FROM {sql.PANEL}, box"""


def weight_target_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 50 by 50 joint histogram of weight and target, as an alternative to a scatter plot."""
    return distributions.joint_histogram(
        panel(spark, sf_dir), {"weight_bin": "weight", "target_bin": TARGET}
    )


_GRID_CELL = (
    "if(min({0}) OVER () = max({0}) OVER (), 25, "
    "least(floor(50 * ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ())), 49))::INT"
)
WEIGHT_TARGET_HISTOGRAM_SQL = f"""
    SELECT weight_bin, target_bin, count(*) AS n_rows
    FROM (SELECT {_GRID_CELL.format("weight")} AS weight_bin, {_GRID_CELL.format(TARGET)} AS target_bin
          FROM {sql.PANEL} WHERE weight IS NOT NULL AND responder_6 IS NOT NULL)
    GROUP BY ALL"""


def weight_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise weights by date and by target quantile bin to show where high weights are concentrated."""
    return distributions.weight_profile(
        panel(spark, sf_dir, "date_id", *_PLOTTED_COLUMNS)
    )


WEIGHT_PROFILE_SQL = f"""
    SELECT grouped_by, group_id, count(*) AS n_rows, count(weight) AS n_weights, avg(weight) AS mean_weight,
           stddev_samp(weight) AS std_weight, min(weight) AS min_weight, max(weight) AS max_weight
    FROM (SELECT weight, unnest(['date', 'target_bin']) AS grouped_by,
                 unnest([date_id, coalesce({sql.bin_index(TARGET)}, -1)]) AS group_id
          FROM {sql.PANEL}, {sql.edges(TARGET, 100)})
    GROUP BY ALL"""


def quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each row to one of up to 100 equal-frequency bins of the target."""
    return distributions.quantile_bins(
        panel(spark, sf_dir, "row_id", TARGET), TARGET, "target_bin"
    ).drop(TARGET)


QUANTILE_BINS_SQL = f"""
    SELECT row_id, {sql.bin_index(TARGET)} AS target_bin, edges[target_bin + 1] AS lower_edge,
           coalesce(edges[target_bin + 2], lower_edge) AS upper_edge
    FROM {sql.PANEL}, {sql.edges(TARGET, 100)}"""


def hill_tail_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each responder's upper tail index with the Hill estimator."""
    return tails.hill_tail_index(panel(spark, sf_dir, *RESPONDERS), RESPONDERS)


_HILL_AGGREGATES = """max(u) AS threshold, count(*) FILTER (WHERE x > u) AS n_tail,
           n_tail / sum(CASE WHEN x > u AND u > 0 THEN ln(x / u) END) AS tail_index"""
HILL_TAIL_INDEX_SQL = f"""
    WITH cell AS {sql.unpivot(sql.PANEL, RESPONDERS)}
    SELECT name AS column_name, {_HILL_AGGREGATES}
    FROM cell JOIN (SELECT name, quantile_cont(x, 0.95) AS u FROM cell GROUP BY name) USING (name) GROUP BY name"""


def symbol_tail_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the target's volatility, excess kurtosis and tail index for each symbol."""
    return tails.tail_profile(panel(spark, sf_dir, "row_id", "symbol_id", TARGET))


SYMBOL_TAIL_PROFILE_SQL = f"""
    WITH cell AS (SELECT symbol_id, responder_6 AS x FROM {sql.PANEL}),
         level AS (SELECT symbol_id, quantile_cont(x, 0.95) AS u, avg(x) AS m FROM cell GROUP BY symbol_id)
    SELECT symbol_id, count(x) AS n_present, avg(x) AS mean_target, stddev_samp(x) AS std_target,
           if(min(x) < max(x), avg((x - m) ** 4) / avg((x - m) ** 2) ** 2 - 3, NULL) AS excess_kurtosis, {_HILL_AGGREGATES}
    FROM cell JOIN level USING (symbol_id) GROUP BY symbol_id"""


def target_tail_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows where the target exceeds its 95th percentile."""
    return nullify_non_finite(
        tails.tail_rows(panel(spark, sf_dir, *IDENTIFIERS, TARGET, "weight"), TARGET)
    )


TARGET_TAIL_ROWS_SQL = f"""
    SELECT {sql.IDS}, responder_6, weight, threshold
    FROM {sql.PANEL}, (SELECT quantile_cont(responder_6, 0.95) AS threshold FROM {sql.PANEL})
    WHERE responder_6 > threshold"""


def survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the empirical survival function at each target value, for a log-log tail plot."""
    return tails.survival_curve(panel(spark, sf_dir, "row_id", TARGET), TARGET)


SURVIVAL_CURVE_SQL = f"""
    SELECT row_id, responder_6, row_number() OVER (ORDER BY responder_6, row_id) - 1 AS sort_index,
           (count(*) OVER () - sort_index) / count(*) OVER () AS survival
    FROM {sql.PANEL} WHERE responder_6 IS NOT NULL"""


def exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all exploratory tables and return a one-row summary of the panel."""
    return explore(spark, panel_path(sf_dir), scratch_path(spark, "exploration"))


EXPLORATION_REPORT_SQL = f"""
    SELECT n_rows, missing_cells, m.mean_value AS target_mean, sample_variance AS target_variance,
           skew AS target_skewness, excess_kurtosis AS target_kurtosis, tail_index AS target_tail_index,
           w.n_present AS weight_count, w.mean_value AS weight_mean, std_value AS weight_std, min_value AS weight_min,
           q1 AS weight_q1, median_value AS weight_median, q3 AS weight_q3, max_value AS weight_max, weight_target_corr
    FROM (SELECT count(*) AS n_rows, {sql.correlation("weight", TARGET)} AS weight_target_corr FROM {sql.PANEL}),
         (SELECT count(*) - count(x) AS missing_cells FROM {sql.unpivot(sql.PANEL, VALUES)}),
         ({RESPONDER_MOMENTS_SQL}) m, ({HILL_TAIL_INDEX_SQL}) h, ({DESCRIBE_COLUMNS_SQL}) w
    WHERE m.column_name = 'responder_6' AND h.column_name = 'responder_6' AND w.column_name = 'weight'"""
