"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tickloom.sources.schemas import FEATURES, RESPONDERS, VALUES

IDS = "row_id, date_id, time_id, symbol_id"


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for `{0}` in the template and join the results."""
    return separator.join(template.format(value) for value in values)


def uniform_hash(seed: int) -> str:
    return f"(('0x' || substr(md5('{seed}:' || row_id), 1, 8))::BIGINT / 4294967296)"


def split(seed: int, test_share: float) -> str:
    return f"if({uniform_hash(seed)} < {test_share}, 'test', 'train')"


def unpivot(source: str, columns: Sequence[str], id_columns: str = "row_id") -> str:
    """Build a subquery that unpivots `columns` into `name` and value `x`, keeping `id_columns` and null values."""
    names = format_each("'{0}'", columns)
    values = format_each("{0}::DOUBLE", columns)
    return f"(SELECT {id_columns}, unnest([{names}]) AS name, unnest([{values}]) AS x FROM {source})"


FINITE_VALUES = format_each("if(isfinite({0}), {0}, NULL) AS {0}", VALUES)
PANEL = f"(SELECT {IDS}, {FINITE_VALUES}, partition_id FROM market_panel)"
PACKED = f"weight, [{', '.join(FEATURES)}] AS features, [{', '.join(RESPONDERS)}] AS responders"

ACCEPTED_ARRIVALS = f"""(
    SELECT {IDS}, arrival_id, received_at, {FINITE_VALUES}, remark FROM panel_arrivals
    WHERE {format_each("{0} IS NOT NULL", IDS.split(", "), " AND ")})"""

LATEST_ARRIVALS = f"""(
    SELECT * FROM {ACCEPTED_ARRIVALS}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, arrival_id DESC) = 1)"""

MERGED_PANEL = f"""(
    SELECT *, if(row_id IN (SELECT row_id FROM market_panel), 'updated', 'inserted') AS origin FROM {LATEST_ARRIVALS}
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM {PANEL} ANTI JOIN {ACCEPTED_ARRIVALS} USING (row_id))"""

LATEST_FORECASTS = """(
    SELECT model_name, row_id, if(isfinite(prediction), prediction, NULL) AS p FROM model_forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY issued_at DESC, forecast_id DESC) = 1)"""

SCORED_FORECASTS = f"""(
    SELECT model_name, date_id, p, responder_6 AS y, weight AS w FROM {LATEST_FORECASTS} JOIN {PANEL} USING (row_id)
    WHERE p IS NOT NULL AND responder_6 IS NOT NULL AND weight IS NOT NULL)"""


def correlation(x: str, y: str) -> str:
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"if(min({x}) {pair_filter} < max({x}) {pair_filter} AND min({y}) {pair_filter} < max({y}) {pair_filter}, corr({x}, {y}), NULL)"


def edges(column: str, n_bins: int) -> str:
    """Build a one-row subquery listing a panel column's distinct quantiles as `edges`, using integer positions."""
    return f"""(
        WITH sorted AS (SELECT {column} AS x, row_number() OVER (ORDER BY {column}) - 1 AS i,
                               coalesce(lead({column}) OVER (ORDER BY {column}), {column}) AS above
                        FROM {PANEL} WHERE {column} IS NOT NULL),
             places AS (SELECT k * ((SELECT count(*) FROM sorted) - 1) AS place FROM range({n_bins + 1}) t(k))
        SELECT list_sort(list(DISTINCT x + (above - x) * (place % {n_bins} / {n_bins}))) AS edges
        FROM places JOIN sorted ON i = place // {n_bins})"""


def bin_index(value: str) -> str:
    n_edges_below = f"len(list_filter(edges, lambda edge: edge < {value}))"
    return f"if({value} IS NULL, NULL, greatest({n_edges_below} - 1, 0))::INT"


def linear_predictions(source: str, id_columns: str) -> str:
    """Build a query that scores each row of `source` with every saved linear model."""
    return f"""
        SELECT {id_columns}, model_name, sum(coefficient * coalesce(inputs[slot], fill_value)) AS prediction
        FROM (SELECT {id_columns}, [{", ".join(FEATURES)}] AS inputs FROM {source}),
             (SELECT *, list_position([{format_each("'{0}'", FEATURES)}], term_name) AS slot FROM linear_terms)
        GROUP BY ALL"""


def _recursive_ema_step(column: str, span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow({span - 1} / {span + 1}, idle + 1)"
    return f"coalesce(({decay} * {column} + {alpha} * x) / ({decay} + {alpha}), x, {column})"


def series_cells(source: str, columns: Sequence[str], series: str = "symbol_id") -> str:
    """Build a subquery of all time-series features in long format, computing EMAs with a recursive CTE."""
    ema_updates = format_each(
        "if(x IS NULL, ema_{0}, (coalesce(ema_{0}, 0) * mass_{0} * (1 - 2 / ({0} + 1)) + x) "
        "/ (mass_{0} * (1 - 2 / ({0} + 1)) + 1)), mass_{0} * (1 - 2 / ({0} + 1)) + (x IS NOT NULL)::INT",
        (7, 14, 21),
    )
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER w AS i, coalesce(lag(x) OVER w - lag(x, 2) OVER w, 0) AS change
        FROM {unpivot(source, columns, f"{IDS}, {series} AS series")}
        WINDOW w AS (PARTITION BY series, name ORDER BY date_id, time_id, row_id)),
    averages AS (
        SELECT series, name, 0::BIGINT AS i, 0 AS idle,
               {format_each("NULL::DOUBLE AS ema_{0}, 0::DOUBLE AS mass_{0}", (7, 14, 21))},
               {format_each("NULL::DOUBLE AS {0}", ("smooth_12", "smooth_26", "macd", "macd_signal"))}
        FROM numbered WHERE i = 1
        UNION ALL
        SELECT n.series, n.name, n.i, if(x IS NULL, idle + 1, 0), {ema_updates},
               {_recursive_ema_step("smooth_12", 12)}, {_recursive_ema_step("smooth_26", 26)}, smooth_12 - smooth_26,
               coalesce(0.8 * macd_signal + 0.2 * (smooth_12 - smooth_26), smooth_12 - smooth_26)
        FROM averages a JOIN numbered n ON n.series = a.series AND n.name = a.name AND n.i = a.i + 1)
    SELECT *, {format_each("lag(x, {0}) OVER w AS lag_{0}", (1, 2, 3, 7, 14, 21))},
           if(count(x) OVER last_7 = 7, avg(x) OVER last_7, NULL) AS rolling_mean_7,
           if(count(x) OVER last_7 = 7, stddev_samp(x) OVER last_7, NULL) AS rolling_std_7,
           if(i >= 14, 100 - 100 / (1 + avg(greatest(change, 0)) OVER last_14
                                        / (avg(greatest(-change, 0)) OVER last_14 + 1e-5)), NULL) AS rsi,
           avg(x) OVER prior_20 + 2 * stddev_samp(x) OVER prior_20 AS bollinger_upper,
           avg(x) OVER prior_20 - 2 * stddev_samp(x) OVER prior_20 AS bollinger_lower,
           (lag(x) OVER w - max(x) OVER prior_all) / nullif(max(x) OVER prior_all, 0) AS drawdown
    FROM numbered JOIN averages USING (series, name, i)
    WINDOW w AS (PARTITION BY series, name ORDER BY i),
           last_7 AS (PARTITION BY series, name ORDER BY i ROWS 6 PRECEDING),
           last_14 AS (PARTITION BY series, name ORDER BY i ROWS 13 PRECEDING),
           prior_20 AS (PARTITION BY series, name ORDER BY i ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           prior_all AS (PARTITION BY series, name ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def series_columns(
    suffixes: Sequence[str],
    columns: Sequence[str] = RESPONDERS,
    source: str = PANEL,
    series: str = "symbol_id",
) -> str:
    """Build a query that returns each row's identifiers and its features pivoted to `<column>_<suffix>` columns."""
    pivot_exprs = [
        format_each(
            f"max({{0}}) FILTER (WHERE name = '{name}') AS {name}_{{0}}", suffixes
        )
        for name in columns
    ]
    return f"SELECT {IDS}, {', '.join(pivot_exprs)} FROM {series_cells(source, columns, series)} GROUP BY ALL"


def rank_cells() -> str:
    avg_rank = "rank() OVER (PARTITION BY name ORDER BY x NULLS LAST) + (count(*) OVER (PARTITION BY name, x) - 1) / 2"
    return f"""(
        SELECT row_id, name, if(x IS NULL, NULL, ({avg_rank}) / count(*) OVER (PARTITION BY name)) AS rank
        FROM {unpivot(PANEL, RESPONDERS)})"""


def spectrum_cells() -> str:
    squared_component = "sum(z * {wave}(2 * pi() * ({{0}} - 1) * i / n)) ** 2"
    magnitude = f"if(n >= {{0}}, sqrt({squared_component.format(wave='cos')} + {squared_component.format(wave='sin')}), NULL) AS fft_{{0}}"
    return f"""(
        SELECT symbol_id, name, n, {format_each(magnitude, range(1, 6))}
        FROM (SELECT symbol_id, name, coalesce(lag(x) OVER w, 0) AS z, row_number() OVER w - 1 AS i,
                     count(*) OVER (PARTITION BY symbol_id, name) AS n
              FROM {unpivot(PANEL, RESPONDERS, IDS)}
              WINDOW w AS (PARTITION BY symbol_id, name ORDER BY date_id, time_id, row_id))
        GROUP BY symbol_id, name, n)"""


def knn_imputed_values(
    source: str = PANEL, scope: str = "0", donors: str = "true"
) -> str:
    """Build a subquery that imputes missing responders from their five nearest donors, using brute-force KNN."""
    squared_distance = format_each(
        "coalesce((a.v[{0}] - b.v[{0}]) * (a.v[{0}] - b.v[{0}]), 0)",
        range(1, 10),
        " + ",
    )
    n_shared_dims = format_each(
        "(a.v[{0}] + b.v[{0}] IS NOT NULL)::INT", range(1, 10), " + "
    )
    id_columns = (
        f"row_id, {scope} AS scope, {donors} AS donates, [{', '.join(RESPONDERS)}] AS v"
    )
    return f"""(
        WITH cell AS MATERIALIZED {unpivot(source, RESPONDERS, id_columns)},
        nearest AS (
            SELECT a.row_id, a.name, b.row_id AS donor, b.x
            FROM cell a JOIN cell b ON a.name = b.name AND a.scope = b.scope
            WHERE a.x IS NULL AND b.x IS NOT NULL AND b.donates AND {n_shared_dims} > 0
            QUALIFY row_number() OVER (
                PARTITION BY a.row_id, a.name ORDER BY sqrt(9 / ({n_shared_dims}) * ({squared_distance})), b.row_id) <= 5),
        chosen AS (SELECT row_id, name, count(*) AS n, avg(x) AS mean FROM nearest GROUP BY ALL),
        means AS (SELECT scope, name, avg(x) FILTER (WHERE donates) AS fallback FROM cell GROUP BY ALL)
        SELECT row_id, name, coalesce(n, 0)::INT AS n_donors, coalesce(mean, fallback) AS filled_value
        FROM cell JOIN means USING (scope, name) LEFT JOIN chosen USING (row_id, name) WHERE x IS NULL)"""


def screening(unpivoted_candidates: str) -> str:
    """Build a query for each candidate's correlation and F-test against the target on mean-imputed training rows."""
    return f"""
        WITH target AS (SELECT row_id, coalesce(responder_6, avg(responder_6) OVER (), 0) AS y
                        FROM {PANEL} WHERE {uniform_hash(42)} >= 0.1),
             train AS MATERIALIZED (SELECT name, x, y FROM {unpivoted_candidates} JOIN target USING (row_id)),
             filled AS (SELECT name, y, coalesce(x, mean, 0) AS x
                        FROM train JOIN (SELECT name, avg(x) AS mean FROM train GROUP BY name) USING (name)),
             scores AS (SELECT name, count(*) AS n, {correlation("x", "y")} AS r FROM filled GROUP BY name)
        SELECT name AS feature, r AS correlation, (n - 2) * r * r / nullif(1 - r * r, 0) AS f_score,
               coalesce(abs(r) > 0.1, false) AS by_correlation,
               row_number() OVER (ORDER BY r * r DESC NULLS LAST, name) <= 50 AS by_f_test
        FROM scores"""
