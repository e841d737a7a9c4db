"""Schema definitions for the market tables."""

FEATURES = tuple(f"feature_{index:02d}" for index in range(60))
RESPONDERS = tuple(f"responder_{index}" for index in range(9))
VALUES = ("weight", *FEATURES, *RESPONDERS)

OBSERVATION = "row_id bigint, date_id int, time_id int, symbol_id bigint, " + ", ".join(
    f"{name} double" for name in VALUES
)

MARKET_PANEL = f"{OBSERVATION}, partition_id int"
PANEL_ARRIVALS = (
    f"arrival_id bigint, received_at timestamp, {OBSERVATION}, remark string"
)
PRICE_BARS = "bar_id bigint, symbol_id bigint, date_id int, time_id int, px_high double, px_low double, px_close double"
MODEL_FORECASTS = "forecast_id bigint, model_name string, row_id bigint, prediction double, issued_at timestamp"
LINEAR_TERMS = "term_id bigint, model_name string, term_name string, coefficient double, fill_value double"
NETWORK_TENSORS = "tensor_name string, dims array<int>, entries array<double>"
