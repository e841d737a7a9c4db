"""Train/test splitting, cleaning, imputation and scaling queries on the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import array_of, hash_fraction
from tickloom.functions.frames import (
    select_columns,
    create_local_df,
    nullify_non_finite,
    with_columns,
)
from tickloom.operators import cleaning, imputation, series, splits
from tickloom.operators.scaling import fit_robust_scaler
from tickloom.plans import prepare
from tickloom.plans.preprocess import preprocess
from tickloom.queries import duckdb_sql as sql
from tickloom.queries.market import (
    CANDIDATES,
    IDENTIFIERS,
    PACKED_VALUES,
    TARGET,
    panel,
    panel_path,
    read_repartitioned_panel,
)
from tickloom.sources.schemas import FEATURES, RESPONDERS, VALUES
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import write_parquet
from tickloom.spec import PANEL

_ALL_COLUMNS = (*PANEL.metadata, *VALUES)
_FORWARD_FILL_COLUMNS = ("weight", *FEATURES)


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically assign each row to an 80/20 train/test split and to one of five folds."""
    hashed_df = select_columns(
        panel(spark, sf_dir), ["row_id"], h=hash_fraction("row_id", splits.SPLIT_SEED)
    )
    return splits.with_folds(splits.random_split(hashed_df, 0.2))


RANDOM_SPLIT_SQL = f"""
    SELECT row_id, {sql.uniform_hash(42)} AS h, {sql.split(42, 0.2)} AS split, floor({sql.uniform_hash(44)} * 5)::INT AS fold
    FROM market_panel"""


def time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the panel chronologically, holding out the latest 20% of dates for validation."""
    return splits.time_split(panel(spark, sf_dir, "row_id", "date_id"))


TIME_SPLIT_SQL = """
    SELECT row_id, date_id,
           if(dense_rank() OVER (ORDER BY date_id DESC) <= (SELECT ceil(count(DISTINCT date_id) / 5) FROM market_panel),
              'test', 'train') AS split
    FROM market_panel"""


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a stratified 80/20 split that preserves the target's long-tailed distribution in both sets."""
    return splits.stratified_split(panel(spark, sf_dir, "row_id", TARGET), TARGET).drop(
        TARGET
    )


STRATIFIED_SPLIT_SQL = f"""
    WITH binned AS (SELECT row_id, coalesce({sql.bin_index(TARGET)}, -1) AS stratum
                    FROM {sql.PANEL}, {sql.edges(TARGET, 100)}),
         sizes AS (SELECT stratum, count(*) AS s, sum(s) OVER () AS n, (n + 4) // 5 AS t FROM binned GROUP BY stratum),
         quotas AS (SELECT stratum, s * t // n + (row_number() OVER (ORDER BY s * t % n DESC, stratum)
                                                  <= t - sum(s * t // n) OVER ())::INT AS quota
                    FROM sizes)
    SELECT row_id, stratum,
           if(row_number() OVER (PARTITION BY stratum ORDER BY {sql.uniform_hash(42)}, row_id) <= quota,
              'test', 'train') AS split
    FROM binned JOIN quotas USING (stratum)"""


def select_split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label panel rows as train or test using only the row IDs of the stratified test set."""
    test_ids_df = stratified_split(spark, sf_dir).filter(splits.IS_TEST)
    return splits.split_by_ids(
        nullify_non_finite(panel(spark, sf_dir, *IDENTIFIERS, TARGET, "weight")),
        test_ids_df,
    )


SELECT_SPLIT_ROWS_SQL = f"""
    SELECT {sql.IDS}, responder_6, weight, split FROM {sql.PANEL} JOIN ({STRATIFIED_SPLIT_SQL}) USING (row_id)"""


def drop_constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel without its empty and constant columns, and return each column's classification."""
    panel_df = panel(spark, sf_dir)
    classifications = cleaning.classify_columns(panel_df, panel_df.columns)
    pruned_df = read_repartitioned_panel(spark, sf_dir).drop(
        *cleaning.uninformative_columns(classifications)
    )
    if pruned_df.columns:
        write_parquet(pruned_df, scratch_path(spark, "pruned"))
    rows = [
        (name, classification, name in pruned_df.columns)
        for name, classification in classifications.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, verdict string, kept boolean"
    )


DROP_CONSTANT_COLUMNS_SQL = f"""
    SELECT name AS column_name, ['empty', 'constant', 'varies'][least(count(DISTINCT x), 2) + 1] AS verdict,
           verdict = 'varies' AS kept
    FROM {sql.unpivot(sql.PANEL, _ALL_COLUMNS)} GROUP BY name"""


def downcast_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel downcast to the narrowest types that fit its values, and return the source and stored types."""
    panel_df = panel(spark, sf_dir)
    downcast_df = cleaning.cast_columns(
        read_repartitioned_panel(spark, sf_dir), cleaning.narrowest_types(panel_df)
    )
    stored_df = write_parquet(downcast_df, scratch_path(spark, "narrowed"))
    rows = [
        (name, old_type, new_type)
        for (name, old_type), (_, new_type) in zip(panel_df.dtypes, stored_df.dtypes)
    ]
    return create_local_df(
        spark, rows, "column_name string, source_type string, stored_type string"
    )


DOWNCAST_TYPES_SQL = f"""
    SELECT name AS column_name,
           CASE WHEN name IN ('row_id', 'symbol_id') THEN 'bigint' WHEN suffix(name, '_id') THEN 'int'
                ELSE 'double' END AS source_type,
           CASE WHEN source_type = 'double'
                     THEN if(max(abs(x - coalesce(try_cast(x AS FLOAT), 0))) > 0.0005, 'double', 'float')
                WHEN min(x) >= -128 AND max(x) < 128 THEN 'tinyint'
                WHEN min(x) >= -32768 AND max(x) < 32768 THEN 'smallint'
                WHEN min(x) >= -2147483648 AND max(x) < 2147483648 THEN 'int' ELSE 'bigint' END AS stored_type
    FROM {sql.unpivot(sql.PANEL, _ALL_COLUMNS)} GROUP BY name"""


def demean_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subtract the per-date mean from the target."""
    panel_df = panel(spark, sf_dir, "row_id", "date_id", TARGET)
    return cleaning.demean(panel_df, TARGET, "date_id", "date_mean", "demeaned").drop(
        TARGET
    )


DEMEAN_BY_DATE_SQL = f"""
    SELECT row_id, date_id, avg(responder_6) OVER (PARTITION BY date_id) AS date_mean,
           responder_6 - date_mean AS demeaned
    FROM {sql.PANEL}"""


def clip_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip each feature to its 1st and 99th percentiles."""
    return select_columns(
        cleaning.clip_outliers(panel(spark, sf_dir), FEATURES),
        ["row_id"],
        features=array_of(FEATURES),
    )


CLIP_OUTLIERS_SQL = f"""
    WITH cell AS {sql.unpivot(sql.PANEL, FEATURES)},
         limits AS (SELECT name, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM cell GROUP BY name)
    SELECT row_id, list(CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END ORDER BY name) AS features
    FROM cell JOIN limits USING (name) GROUP BY row_id"""


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values with the column mean."""
    return select_columns(
        cleaning.impute_mean(panel(spark, sf_dir), VALUES), ["row_id"], **PACKED_VALUES
    )


IMPUTE_MEAN_SQL = f"""
    SELECT row_id, {sql.PACKED}
    FROM (SELECT row_id, {sql.format_each("coalesce({0}, avg({0}) OVER ()) AS {0}", VALUES)} FROM {sql.PANEL})"""


def forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing weight and feature values within each symbol."""
    filled_df = series.forward_fill(
        panel(spark, sf_dir, *IDENTIFIERS, *_FORWARD_FILL_COLUMNS),
        _FORWARD_FILL_COLUMNS,
    )
    return select_columns(
        filled_df, [*IDENTIFIERS, "weight"], features=array_of(FEATURES)
    )


FORWARD_FILL_SQL = f"""
    SELECT {sql.IDS}, last_value(weight IGNORE NULLS) OVER w AS weight,
           [{sql.format_each("last_value({0} IGNORE NULLS) OVER w", FEATURES)}] AS features
    FROM {sql.PANEL} WINDOW w AS (PARTITION BY symbol_id ORDER BY date_id, time_id, row_id)"""


def whole_table_forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing weight and feature values without partitioning by symbol."""
    filled_df = series.forward_fill(
        panel(spark, sf_dir, *IDENTIFIERS, *_FORWARD_FILL_COLUMNS),
        _FORWARD_FILL_COLUMNS,
        series=(),
    )
    return select_columns(
        filled_df, [*IDENTIFIERS, "weight"], features=array_of(FEATURES)
    )


WHOLE_TABLE_FORWARD_FILL_SQL = FORWARD_FILL_SQL.replace("PARTITION BY symbol_id ", "")


def impute_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing responders from the five nearest neighbours in the whole panel."""
    return imputation.impute_knn(
        panel(spark, sf_dir, "row_id", *RESPONDERS), RESPONDERS
    )


IMPUTE_KNN_SQL = f"""
    SELECT row_id, {sql.format_each("max(coalesce(x, filled_value)) FILTER (WHERE name = '{0}') AS {0}", RESPONDERS)}
    FROM {sql.unpivot(sql.PANEL, RESPONDERS)} LEFT JOIN {sql.knn_imputed_values()} USING (row_id, name)
    GROUP BY row_id"""


def impute_knn_within_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing responders from the five nearest neighbours on the same date to avoid leakage from later dates."""
    panel_df = panel(spark, sf_dir, "row_id", "date_id", *RESPONDERS)
    return imputation.donor_fills(panel_df, RESPONDERS, within="date_id").drop(
        "donor_ids"
    )


IMPUTE_KNN_WITHIN_DATE_SQL = f"""
    SELECT row_id, name AS column_name, n_donors, filled_value FROM {sql.knn_imputed_values(scope="date_id")}"""


def approx_knn_donors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest-neighbour donors for each missing responder.

    The distance to the farthest donor is at most 1.25 times that of an exact search.
    """
    return imputation.donor_fills(
        panel(spark, sf_dir, "row_id", *RESPONDERS), RESPONDERS, slack=1.25
    )


def impute_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the whole panel, using KNN for responders and forward fill for the other value columns."""
    return select_columns(
        imputation.impute_by_role(panel(spark, sf_dir)), IDENTIFIERS, **PACKED_VALUES
    )


IMPUTE_BY_ROLE_SQL = f"""
    SELECT carried.*, [{", ".join(RESPONDERS)}] AS responders
    FROM ({FORWARD_FILL_SQL}) carried JOIN ({IMPUTE_KNN_SQL}) USING (row_id)"""


def preprocess_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the preprocessed train and test tables, and return their union.

    Columns are cast back to the panel's types, and dropped columns are returned as null.
    """
    preprocessed = preprocess(
        spark, panel_path(sf_dir), scratch_path(spark, "preprocessed")
    )
    cast_exprs = {
        name: f"CAST({'NULL' if name in preprocessed.dropped else name} AS {dtype})"
        for name, dtype in panel(spark, sf_dir).dtypes
    }
    combined_df = with_columns(
        splits.union_train_test(preprocessed.train, preprocessed.test), cast_exprs
    )
    return select_columns(combined_df, [*IDENTIFIERS, splits.SPLIT], **PACKED_VALUES)


PREPROCESS_TRAIN_TEST_SQL = f"""
    WITH labelled AS MATERIALIZED (SELECT * FROM {sql.PANEL} JOIN ({STRATIFIED_SPLIT_SQL}) USING (row_id)),
    filled AS (
        SELECT *, if(prefix(name, 'responder'), coalesce(x, filled_value), last_value(x IGNORE NULLS) OVER w) AS full_x
        FROM {sql.unpivot("labelled", VALUES, f"{sql.IDS}, split")}
        LEFT JOIN {sql.knn_imputed_values("labelled", donors="split = 'train'")} USING (row_id, name)
        WINDOW w AS (PARTITION BY symbol_id, name ORDER BY date_id, time_id, row_id)),
    fate AS (
        SELECT name, count(DISTINCT x) FILTER (WHERE split = 'train') > 1 AS kept,
               max(abs(full_x - coalesce(try_cast(full_x AS FLOAT), 0))) <= 0.0005 AS narrowed
        FROM filled GROUP BY name),
    stored AS (
        SELECT *, if(kept, if(narrowed, try_cast(full_x AS FLOAT)::DOUBLE, full_x), NULL) AS v
        FROM filled JOIN fate USING (name))
    SELECT {sql.IDS}, split, max(v) FILTER (WHERE name = 'weight') AS weight,
           list(v ORDER BY name) FILTER (WHERE prefix(name, 'feature')) AS features,
           list(v ORDER BY name) FILTER (WHERE prefix(name, 'responder')) AS responders
    FROM stored GROUP BY ALL"""


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale the network's input features by the training set's median and interquartile range, and save the scaler."""
    split_df = splits.random_split(
        panel(spark, sf_dir, "row_id", *CANDIDATES), prepare.TEST_SHARE
    )
    scaler = fit_robust_scaler(split_df.filter(splits.IS_TRAIN), CANDIDATES)
    scaler.save(spark, scratch_path(spark, "robust-scaler"))
    return select_columns(
        scaler.transform(split_df),
        ["row_id", splits.SPLIT],
        inputs=array_of(CANDIDATES),
    )


_TRAIN_MEAN_IMPUTED = f"""(
    SELECT row_id, split, name, coalesce(x, avg(x) FILTER (WHERE split = 'train') OVER (PARTITION BY name), 0) AS x
    FROM {sql.unpivot(sql.PANEL, VALUES, f"row_id, {sql.split(42, 0.1)} AS split")})"""

ROBUST_SCALE_SQL = f"""
    WITH cell AS {_TRAIN_MEAN_IMPUTED},
         fit AS (SELECT name, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM cell WHERE split = 'train' GROUP BY name)
    SELECT row_id, split, list((x - q[2]) / if(q[3] > q[1], q[3] - q[1], 1) ORDER BY name) AS inputs
    FROM cell JOIN fit USING (name) WHERE name NOT IN ('weight', 'responder_6') GROUP BY ALL"""


def prepare_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model-ready table with a 10% holdout, excluding features that leak the target.

    Mean imputation and standard scaling are fitted on the training set.
    """
    prepared_df = prepare.prepare_training_set(
        spark, panel_path(sf_dir), scratch_path(spark, "prepared")
    )
    return prepared_df.selectExpr(
        "row_id",
        splits.SPLIT,
        f"{array_of(CANDIDATES)} AS candidates",
        TARGET,
        "weight",
    )


PREPARE_TRAINING_SET_SQL = f"""
    WITH cell AS {_TRAIN_MEAN_IMPUTED},
         fit AS (SELECT name, avg(x) AS m, if(min(x) < max(x), stddev_pop(x), 1) AS s
                 FROM cell WHERE split = 'train' GROUP BY name)
    SELECT row_id, split,
           list((x - m) / s ORDER BY name) FILTER (WHERE name NOT IN ('weight', 'responder_6')) AS candidates,
           max(x) FILTER (WHERE name = 'responder_6') AS responder_6, max(x) FILTER (WHERE name = 'weight') AS weight
    FROM cell JOIN fit USING (name) GROUP BY ALL"""
