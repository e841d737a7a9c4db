"""Command-line interface: `python -m tickloom <job> SOURCE OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.models.autoencoder import AutoencoderSettings
from tickloom.models.linear import load_linear_models
from tickloom.plans import (
    combine,
    compare,
    encode,
    end_to_end,
    engineer,
    explore,
    forecast,
    merge,
    prepare,
    preprocess,
    reduce,
    refresh,
    stability,
    train,
)
from tickloom.session import build_session
from tickloom.sources.schemas import LINEAR_TERMS, MODEL_FORECASTS, PANEL_ARRIVALS
from tickloom.sources.scratch import temporary_scratch_dir
from tickloom.sources.tables import read_parquet
from tickloom.spec import PANEL, PanelSpec
from tickloom.streaming import ingest, scoring, summaries
from tickloom.streaming.feeds import read_feed

BATCH_JOBS: dict[str, Callable] = {
    "combine": combine.combine_partitions,
    "explore": explore.explore,
    "preprocess": preprocess.preprocess,
    "engineer": engineer.engineer,
    "prepare": prepare.prepare_training_set,
    "train-autoencoder": encode.train_autoencoder,
    "encode": encode.encode,
    "select": reduce.select_features,
    "pca": reduce.project_features,
    "leaderboard": train.leaderboard,
    "export": train.export_predictions,
    "compare": compare.compare_feature_sets,
    "stability": stability.holdout_stability,
    "run-all": end_to_end.run_all,
    "merge": merge.merge_arrivals,
    "refresh": refresh.refresh_features,
    "forecast": forecast.forecast_new_rows,
}
STREAMING_JOBS: dict[str, Callable] = {
    "stream-ingest": ingest.start_ingest,
    "stream-features": ingest.start_series_features,
    "stream-daily-means": summaries.start_daily_means,
    "stream-predictions": scoring.start_scoring,
    "stream-model-scores": summaries.start_model_scores,
}

# Job parameters listed here are exposed as CLI options of the same name, with defaults from the job's signature.
_ARGUMENT_SPECS: dict[str, dict] = {
    "arrivals": {"required": True, "help": "table of new and corrected rows"},
    "test_share": {
        "type": float,
        "help": "share of the rows held out (default: %(default)s)",
    },
    "test_shares": {
        "type": float,
        "nargs": "+",
        "help": "shares of the rows held out (default: %(default)s)",
    },
    "seed": {"type": int, "help": "seed of the split (default: %(default)s)"},
    "seeds": {
        "type": int,
        "nargs": "+",
        "help": "seeds of the splits (default: %(default)s)",
    },
    "neighbours": {
        "type": int,
        "help": "nearest rows that fill a responder (default: %(default)s)",
    },
    "min_correlation": {
        "type": float,
        "help": "correlation above which a feature is kept (default: %(default)s)",
    },
    "top": {
        "type": int,
        "help": "features kept by each ranking (default: %(default)s)",
    },
    "variance_share": {
        "type": float,
        "help": "variance that the components explain (default: %(default)s)",
    },
    "interval": {"help": "keep running, with a trigger such as '1 minute'"},
}
_SMALL_RESULT_JOBS = (
    "explore",
    "train-autoencoder",
    "select",
    "leaderboard",
    "compare",
    "stability",
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a panel job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    commands = {}
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        command = commands[name] = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        command.add_argument("source", help="input table or folder")
        command.add_argument("output", help="output table or folder")
        command.add_argument(
            "--target",
            default=PANEL.target,
            help="column to predict (default: %(default)s)",
        )
        command.add_argument(
            "--weight",
            default=PANEL.weight,
            help="column of sample weights (default: %(default)s)",
        )
        command.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _ARGUMENT_SPECS:
                option = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    option, default=parameter.default, **_ARGUMENT_SPECS[parameter.name]
                )
            elif isinstance(defaults := parameter.default, AutoencoderSettings):
                command.add_argument(
                    "--latent",
                    type=int,
                    default=defaults.latent,
                    help="size of the code",
                )
                command.add_argument(
                    "--epochs",
                    type=int,
                    default=defaults.max_epochs,
                    help="most epochs",
                )
                command.add_argument(
                    "--shard-rows",
                    type=int,
                    default=defaults.shard_rows,
                    help="rows per network copy",
                )
    commands["stream-predictions"].add_argument(
        "--terms", required=True, help="table of saved linear models"
    )
    commands["stream-model-scores"].add_argument(
        "--panel", required=True, help="panel with the true outcomes"
    )
    return parser


def _build_job_options(args: argparse.Namespace) -> dict:
    options = {
        name: value for name, value in vars(args).items() if name in _ARGUMENT_SPECS
    }
    return {"spec": PanelSpec(target=args.target, weight=args.weight), **options}


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _build_job_options(args)
    if "latent" in args:
        options["settings"] = AutoencoderSettings(
            args.latent, args.epochs, shard_rows=args.shard_rows
        )
    result = BATCH_JOBS[args.job](spark, args.source, output=args.output, **options)
    if args.job in _SMALL_RESULT_JOBS:
        result.show(1000, truncate=False)


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    options = _build_job_options(args)
    if "terms" in args:
        options["models"] = load_linear_models(
            read_parquet(spark, args.terms, LINEAR_TERMS)
        )
    if "panel" in args:
        options["panel"] = read_parquet(spark, args.panel)
    stream = read_feed(
        spark, args.source, MODEL_FORECASTS if "panel" in args else PANEL_ARRIVALS
    )
    return STREAMING_JOBS[args.job](stream, output=args.output, **options)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_scratch_dir(spark):
        if args.job in BATCH_JOBS:
            _run_batch(spark, args)
        else:
            _start_stream(spark, args).awaitTermination()
