"""Time-series, spectral, rank and interaction feature queries on the panel."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import array_of
from tickloom.functions.frames import (
    select_columns,
    create_local_df,
    nullify_non_finite,
)
from tickloom.operators import ranks
from tickloom.operators.blocks import plan_blocks
from tickloom.operators.exponential import Ema, Macd, RecursiveEma
from tickloom.operators.indicators import (
    AverageTrueRange,
    BollingerBands,
    Drawdown,
    Lags,
    RollingStats,
    Rsi,
    breakout_expr,
)
from tickloom.operators.interactions import add_interactions, product_names, ratio_names
from tickloom.operators.selection import (
    SCREENING_SCHEMA,
    candidate_features,
    screen_features,
)
from tickloom.operators.series import (
    SeriesFeature,
    add_series_features,
    output_names,
    standard_features,
)
from tickloom.operators.spectra import add_spectra, spectra
from tickloom.operators.splits import IS_TRAIN, random_split
from tickloom.plans.engineer import engineer, widen
from tickloom.plans.prepare import TEST_SHARE
from tickloom.queries import duckdb_sql as sql
from tickloom.queries.market import (
    IDENTIFIERS,
    OTHER_RESPONDERS,
    TARGET,
    panel,
    panel_path,
    table_path,
)
from tickloom.sources.schemas import FEATURES, PRICE_BARS, RESPONDERS
from tickloom.sources.scratch import materialize, scratch_path
from tickloom.sources.tables import read_parquet
from tickloom.spec import PANEL

STANDARD_SUFFIXES = [
    name.removeprefix(f"{TARGET}_")
    for name in output_names(standard_features([TARGET]))
]

_SPECTRAL_SUFFIXES = [f"fft_{i}" for i in range(1, 6)]
_INTERACTIONS = {
    "products": array_of(product_names(RESPONDERS)),
    "ratios": array_of(ratio_names(RESPONDERS)),
}


def _compute_responder_feature(
    spark: SparkSession, sf_dir: str, feature: SeriesFeature
) -> DataFrame:
    return add_series_features(
        panel(spark, sf_dir, *IDENTIFIERS, *RESPONDERS), [feature]
    ).drop(*RESPONDERS)


def lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lag all features and responders by 1, 2, 3, 7, 14 and 21 rows within each symbol."""
    column_groups = {"feature": FEATURES, "responder": RESPONDERS}
    lags = Lags(list(column_groups))
    array_exprs = {name: array_of(columns) for name, columns in column_groups.items()}
    packed_df = select_columns(
        nullify_non_finite(panel(spark, sf_dir)), IDENTIFIERS, **array_exprs
    )
    padded_lag_exprs = {
        f"{name}_lag_{lag}": f"coalesce({name}_lag_{lag}, array_repeat(CAST(NULL AS DOUBLE), {len(columns)}))"
        for name, columns in column_groups.items()
        for lag in lags.lags
    }
    values_per_row = len(lags.lags) * sum(map(len, column_groups.values()))
    blocks = plan_blocks(
        packed_df, PANEL.series, PANEL.order, lags.lookback, row_values=values_per_row
    )
    return select_columns(
        add_series_features(packed_df, [lags], blocks=blocks),
        IDENTIFIERS,
        **padded_lag_exprs,
    )


_LAG_ARRAYS = ", ".join(
    f"[{sql.format_each(f'lag({{0}}, {lag}) OVER w', columns)}] AS {group}_lag_{lag}"
    for group, columns in (("feature", FEATURES), ("responder", RESPONDERS))
    for lag in (1, 2, 3, 7, 14, 21)
)
LAG_FEATURES_SQL = f"""
    SELECT {sql.IDS}, {_LAG_ARRAYS}
    FROM {sql.PANEL} WINDOW w AS (PARTITION BY symbol_id ORDER BY date_id, time_id, row_id)"""


def rolling_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's 7-row rolling mean and standard deviation per symbol."""
    return _compute_responder_feature(spark, sf_dir, RollingStats(RESPONDERS))


ROLLING_STATS_SQL = sql.series_columns(["rolling_mean_7", "rolling_std_7"])


def ema_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's exponential moving averages (EMAs) with spans 7, 14 and 21."""
    return _compute_responder_feature(spark, sf_dir, Ema(RESPONDERS))


EMA_FEATURES_SQL = sql.series_columns(["ema_7", "ema_14", "ema_21"])


def ema_recursive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's fast and slow recursive EMAs."""
    return _compute_responder_feature(spark, sf_dir, RecursiveEma(RESPONDERS))


EMA_RECURSIVE_SQL = sql.series_columns(["smooth_12", "smooth_26"])


def rsi_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's 14-row relative strength index (RSI) using past values only."""
    return _compute_responder_feature(spark, sf_dir, Rsi(RESPONDERS))


RSI_FEATURES_SQL = sql.series_columns(["rsi"])


def macd_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's MACD line and signal line using past values only."""
    return _compute_responder_feature(spark, sf_dir, Macd(RESPONDERS))


MACD_FEATURES_SQL = sql.series_columns(["macd", "macd_signal"])


def bollinger_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's upper and lower Bollinger Bands using past values only."""
    return _compute_responder_feature(spark, sf_dir, BollingerBands(RESPONDERS))


BOLLINGER_BANDS_SQL = sql.series_columns(["bollinger_upper", "bollinger_lower"])


def drawdown_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's drawdown from its running maximum using past values only."""
    return _compute_responder_feature(spark, sf_dir, Drawdown(RESPONDERS))


DRAWDOWN_FEATURES_SQL = sql.series_columns(["drawdown"])


def whole_table_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the target's RSI, MACD, Bollinger Bands and drawdown without partitioning by symbol."""
    features = [
        indicator_cls([TARGET])
        for indicator_cls in (Rsi, Macd, BollingerBands, Drawdown)
    ]
    return add_series_features(
        panel(spark, sf_dir, *IDENTIFIERS, TARGET), features, series=()
    ).drop(TARGET)


WHOLE_TABLE_INDICATORS_SQL = sql.series_columns(
    ["rsi", "macd", "macd_signal", "bollinger_upper", "bollinger_lower", "drawdown"],
    [TARGET],
    series="0",
)


def bollinger_breakouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the target's lags and rolling statistics for each row, and flag Bollinger Band breakouts."""
    features = [
        Lags([TARGET], (1, 2, 3)),
        RollingStats([TARGET]),
        BollingerBands([TARGET]),
    ]
    features_df = add_series_features(
        panel(spark, sf_dir, *IDENTIFIERS, TARGET), features
    ).toDF(
        *IDENTIFIERS,
        "target",
        "lag_1",
        "lag_2",
        "lag_3",
        "mean_7",
        "std_7",
        "band_upper",
        "band_lower",
    )
    return features_df.selectExpr(
        "*", f"{breakout_expr('target', 'band_lower', 'band_upper')} AS breakout"
    )


BOLLINGER_BREAKOUTS_SQL = f"""
    SELECT {sql.IDS}, x AS target, lag_1, lag_2, lag_3, rolling_mean_7 AS mean_7, rolling_std_7 AS std_7,
           bollinger_upper AS band_upper, bollinger_lower AS band_lower,
           CASE WHEN x + band_upper IS NULL THEN NULL WHEN x > band_upper + 1e-9 THEN 'above'
                WHEN x < band_lower - 1e-9 THEN 'below' ELSE 'inside' END AS breakout
    FROM {sql.series_cells(sql.PANEL, [TARGET])}"""


def average_true_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the price bars and compute the 14-bar average true range (ATR) per symbol."""
    bars_df = materialize(
        read_parquet(spark, table_path(sf_dir, "price_bars"), PRICE_BARS).distinct(),
        "bars",
    )
    feature = AverageTrueRange("px_high", "px_low", "px_close")
    return add_series_features(
        bars_df, [feature], order=("date_id", "time_id", "bar_id")
    ).drop(*feature.columns)


AVERAGE_TRUE_RANGE_SQL = f"""
    WITH bars AS (SELECT DISTINCT bar_id, symbol_id, date_id, time_id,
                         {sql.format_each("if(isfinite(px_{0}), px_{0}, NULL) AS px_{0}", ("high", "low", "close"))}
                  FROM price_bars),
         ranges AS (SELECT *, lag(px_close) OVER (PARTITION BY symbol_id ORDER BY date_id, time_id, bar_id) AS p,
                           greatest(px_high - px_low, abs(px_high - p), abs(px_low - p)) AS true_range
                    FROM bars)
    SELECT bar_id, symbol_id, date_id, time_id, true_range,
           avg(true_range) OVER (PARTITION BY symbol_id ORDER BY date_id, time_id, bar_id ROWS 13 PRECEDING)
               AS px_close_atr
    FROM ranges"""


def spectral_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five lowest-frequency Fourier magnitudes of each non-target responder per symbol."""
    return spectra(
        panel(spark, sf_dir, *IDENTIFIERS, *OTHER_RESPONDERS), OTHER_RESPONDERS
    )


_MAGNITUDES = ", ".join(
    f"max({suffix}) FILTER (WHERE name = '{name}') AS {name}_{suffix}"
    for name in OTHER_RESPONDERS
    for suffix in _SPECTRAL_SUFFIXES
)
SPECTRAL_FEATURES_SQL = f"SELECT symbol_id, n AS n_rows, {_MAGNITUDES} FROM {sql.spectrum_cells()} GROUP BY ALL"


def attach_entity_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the per-symbol spectral features to each panel row."""
    panel_df = panel(spark, sf_dir, *IDENTIFIERS, *OTHER_RESPONDERS)
    return add_spectra(panel_df, OTHER_RESPONDERS).drop(*OTHER_RESPONDERS)


ATTACH_ENTITY_FEATURES_SQL = f"""
    SELECT * EXCLUDE (n_rows)
    FROM (SELECT {sql.IDS} FROM market_panel) JOIN ({SPECTRAL_FEATURES_SQL}) USING (symbol_id)"""


def rank_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each responder's exact global rank, normalized by the row count."""
    return ranks.exact_ranks(panel(spark, sf_dir, "row_id", *RESPONDERS), RESPONDERS)


RANK_TRANSFORM_SQL = f"""
    SELECT row_id, {sql.format_each("max(rank) FILTER (WHERE name = '{0}') AS {0}_rank", RESPONDERS)}
    FROM {sql.rank_cells()} GROUP BY row_id"""


def approx_rank_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each responder's normalized rank to within about 0.001, without shuffling the panel."""
    return ranks.add_approximate_ranks(
        panel(spark, sf_dir, "row_id", *RESPONDERS), RESPONDERS
    ).drop(*RESPONDERS)


def interaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise products and ratios of the responders."""
    interactions_df = add_interactions(
        panel(spark, sf_dir, "row_id", *RESPONDERS), RESPONDERS
    )
    return select_columns(interactions_df, ["row_id"], **_INTERACTIONS)


_PAIRS = list(combinations(RESPONDERS, 2))
INTERACTION_FEATURES_SQL = f"""
    SELECT row_id, [if(isfinite(x), x, NULL) FOR x IN [{sql.format_each("{0[0]} * {0[1]}", _PAIRS)}]] AS products,
           [if(isfinite(x), x, NULL) FOR x IN [{sql.format_each("{0[0]} / ({0[1]} + 1e-5)", _PAIRS)}]] AS ratios
    FROM {sql.PANEL}"""


def engineer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel with all 274 engineered features, and return them as one array column per feature type."""
    engineered_df = engineer(
        spark, panel_path(sf_dir), scratch_path(spark, "engineered")
    )
    rsi_index = STANDARD_SUFFIXES.index("rsi")
    suffixes = [
        *STANDARD_SUFFIXES[:rsi_index],
        *_SPECTRAL_SUFFIXES,
        *STANDARD_SUFFIXES[rsi_index:],
        "rank",
    ]
    array_exprs = {
        f"responder_{suffix}": array_of(
            f"{name}_{suffix}"
            for name in (
                OTHER_RESPONDERS if suffix in _SPECTRAL_SUFFIXES else RESPONDERS
            )
        )
        for suffix in suffixes
    }
    return select_columns(engineered_df, IDENTIFIERS, **array_exprs, **_INTERACTIONS)


_ENGINEERED_CELLS = f"""
    {sql.series_cells(sql.PANEL, RESPONDERS)} JOIN {sql.rank_cells()} USING (row_id, name)
    JOIN {sql.spectrum_cells()} USING (symbol_id, name)"""

ENGINEER_FEATURES_SQL = f"""
    SELECT * FROM (
        SELECT {sql.IDS}, {sql.format_each("list({0} ORDER BY name) AS responder_{0}", [*STANDARD_SUFFIXES, "rank"])},
               {sql.format_each("list({0} ORDER BY name) FILTER (name != 'responder_6') AS responder_{0}", _SPECTRAL_SUFFIXES)}
        FROM {_ENGINEERED_CELLS} GROUP BY ALL)
    JOIN ({INTERACTION_FEATURES_SQL}) USING (row_id)"""


def screen_engineered_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen the engineered table's columns by correlation and F-test, excluding those that leak the target."""
    engineered_df = widen(panel(spark, sf_dir))
    train_df = random_split(engineered_df, TEST_SHARE).filter(IS_TRAIN)
    return create_local_df(
        spark,
        screen_features(train_df, candidate_features(engineered_df.columns), TARGET),
        SCREENING_SCHEMA,
    )


_ALL_SUFFIXES = [*STANDARD_SUFFIXES, *_SPECTRAL_SUFFIXES, "rank"]
_ENGINEERED_CANDIDATES = f"""(
    WITH engineered AS MATERIALIZED (SELECT * FROM {_ENGINEERED_CELLS})
    SELECT * FROM (
        SELECT * FROM {sql.unpivot(sql.PANEL, [*FEATURES, *OTHER_RESPONDERS])}
        UNION ALL
        SELECT row_id, name || unnest([{sql.format_each("'_{0}'", _ALL_SUFFIXES)}]), unnest([{", ".join(_ALL_SUFFIXES)}])
        FROM engineered
        UNION ALL
        SELECT row_id, unnest([{sql.format_each("'{0}'", product_names(RESPONDERS) + ratio_names(RESPONDERS))}]),
               unnest(products || ratios)
        FROM ({INTERACTION_FEATURES_SQL}))
    WHERE contains(name, 'responder_6_lag_') OR NOT (prefix(name, 'responder_6_') OR suffix(name, '_responder_6')))"""

SCREEN_ENGINEERED_FEATURES_SQL = sql.screening(_ENGINEERED_CANDIDATES)
