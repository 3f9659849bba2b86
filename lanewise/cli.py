"""Shipment profitability on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lanewise import queries
from lanewise.errors import InvalidInputError, MissingInputError
from lanewise.model.assessment import assess
from lanewise.model.boosting import Settings
from lanewise.model.trees import TreeModel, load_model
from lanewise.model.tuning import DEFAULT_SEARCH, Search
from lanewise.operators.scenarios import TYPED_FIELDS
from lanewise.plans import experiments, stores
from lanewise.plans.assess import prepare_scenarios, run_assessment
from lanewise.plans.enrich import MODES, OrderSource, ingest_export, run_enrichment
from lanewise.plans.incremental import IncrementalEnrichment
from lanewise.plans.live import Services, fetch_missing
from lanewise.plans.relabel import run_relabel
from lanewise.plans.score import run_scoring
from lanewise.plans.train import run_training
from lanewise.plans.workflow import STAGES, Workflow
from lanewise.schemas import DELIVERY_SCENARIOS, ORDER_LINES
from lanewise.session import build_session
from lanewise.sources.enriched import read_enriched
from lanewise.sources.services import HttpService
from lanewise.sources.tables import Tables, read_table
from lanewise.sources.versioned import publish
from lanewise.streaming.orders import DailyMarketProfit, GeocodeQueue, LabelOrders
from lanewise.streaming.scenarios import AssessScenarios
from lanewise.streaming.weather import RefreshWeather

logger = logging.getLogger("lanewise")

FORMATS = ("parquet", "csv")
EXPERIMENTS = {
    "fit": experiments.train_classifier,
    "cross-validate": experiments.cross_validate,
    "tune": experiments.tune_settings,
    "ablate": experiments.ablate,
    "explain": experiments.explain_classifier,
}
STREAMS = {
    "label-orders": LabelOrders,
    "daily-profit": DailyMarketProfit,
    "geocode-queue": GeocodeQueue,
    "assess": AssessScenarios,
    "weather": RefreshWeather,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (MissingInputError, InvalidInputError) as problem:
        logger.error("%s", problem)
        return 1
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a Latin-1 CSV export into a typed table."""
    ingest_export(spark, args.input, args.output)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Turn order lines into the labelled training table."""
    tables = _get_tables(spark, args)
    saved = _get_stores(spark, args)
    lines = _get_order_source(tables, args).read(spark)
    if services := _build_services(args):
        fetch_missing(lines, tables, saved, services)
    run_enrichment(
        lines,
        tables,
        args.output,
        args.mode,
        output_format=args.output_format,
        stores=saved,
        impute=not args.keep_gaps,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Add loads of order lines to an enriched table."""
    loads = {name: read_table(spark, path, ORDER_LINES) for name, path in args.load}
    IncrementalEnrichment(_get_tables(spark, args), args.output).apply(loads)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate, explain and save the classifier."""
    learner = _get_training_options(spark, args)
    run_training(
        spark, args.input, args.output, source_format=args.input_format, **learner
    )


def _experiment(spark: SparkSession, args: Namespace) -> None:
    """Run one step of model development on an enriched table, and show its result."""
    learner = _get_training_options(spark, args)
    step = partial(
        EXPERIMENTS[args.step], read_enriched(spark, args.input), args.output
    )
    if args.step == "tune":
        result = step(search=learner["search"] or DEFAULT_SEARCH)
    else:
        result = step(settings=learner["settings"])
    result.show(args.rows)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score an enriched table with a saved model."""
    model = load_model(spark, args.model)
    run_scoring(read_enriched(spark, args.input, args.input_format), model, args.output)


def _assess(spark: SparkSession, args: Namespace) -> None:
    """Give what-if deliveries a verdict."""
    tables = _get_tables(spark, args)
    model = _load_saved_model(tables, args)
    path = args.input or tables.path("delivery_scenarios")
    requests = read_table(spark, path, DELIVERY_SCENARIOS)
    saved = _get_stores(spark, args)
    run_assessment(
        requests,
        model,
        tables,
        args.output,
        services=_build_services(args),
        stores=saved,
    )


def _what_if(spark: SparkSession, args: Namespace) -> None:
    """Assess one delivery for today. A field that is left out takes its default."""
    tables = _get_tables(spark, args)
    model = _load_saved_model(tables, args)
    request = spark.range(1).select(
        F.col("id").alias("scenario_id"),
        F.localtimestamp().alias("requested_at"),
        *(
            F.lit(getattr(args, name)).cast("string").alias(name)
            for name in TYPED_FIELDS
        ),
    )
    prepared = prepare_scenarios(request, tables)
    if rejected := prepared.rejected.first():
        raise InvalidInputError(f"Not a number, or out of range: {rejected.errors}")
    assess(prepared.features, model).drop("scenario_id").show(
        truncate=False, vertical=True
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Enrich, train and assess, going on after the last finished stage."""
    tables = Tables(spark, args.data)
    source = _get_order_source(tables, args) if args.input or args.limit else None
    Workflow(
        tables, args.output, source=source, **_get_training_options(spark, args)
    ).run(args.stage)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge logged service replies into a store."""
    job = (
        stores.refresh_geocodes if args.store == "geocodes" else stores.refresh_weather
    )
    job(Tables(spark, args.data), _get_stores(spark, args))


def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Update stored profit figures with the logged service replies."""
    run_relabel(Tables(spark, args.data), args.output, _get_stores(spark, args))


def _import_caches(spark: SparkSession, args: Namespace) -> None:
    """Move JSON caches into the stores."""
    stores.import_caches(
        args.geocode_cache, args.weather_cache, _get_stores(spark, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process Parquet files as they arrive in a folder."""
    tables = _get_tables(spark, args)
    make_job = STREAMS[args.job]
    if make_job is AssessScenarios:
        make_job = partial(make_job, model=_load_saved_model(tables, args))
    job = make_job(tables, args.output)
    job.start(args.input, args.files_per_batch, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show or write its result."""
    result = queries.by_name()[args.name](spark, args.data)
    if args.output:
        publish(result, args.output)
    else:
        result.show(args.rows)


def _get_stores(spark: SparkSession, args: Namespace) -> stores.Stores | None:
    return stores.Stores(spark, args.stores) if args.stores else None


def _get_tables(spark: SparkSession, args: Namespace) -> Tables:
    tables = Tables(spark, args.data)
    saved = _get_stores(spark, args)
    return saved.apply_to(tables) if saved else tables


def _get_order_source(tables: Tables, args: Namespace) -> OrderSource:
    return OrderSource(
        args.input or tables.path("order_lines"), args.input_format, args.limit
    )


def _load_saved_model(tables: Tables, args: Namespace) -> TreeModel:
    return load_model(tables.spark, args.model or tables.path("saved_models"))


def _get_training_options(spark: SparkSession, args: Namespace) -> dict:
    if args.settings_from:
        settings = experiments.load_best_settings(spark, args.settings_from)
        return {"settings": settings, "search": None}
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    search = (
        Search(args.trials, args.search_seconds, seed=args.seed)
        if args.trials
        else None
    )
    return {"settings": settings, "search": search}


def _build_services(args: Namespace) -> Services | None:
    if not (args.geocode_url or args.weather_url):
        return None
    if not (args.geocode_url and args.weather_url and args.stores):
        raise InvalidInputError(
            "Online lookups need --geocode-url, --weather-url and --stores"
        )
    geocoder = HttpService(args.geocode_url, args.geocode_rate, args.connections)
    archive = HttpService(args.weather_url, args.weather_rate, args.connections)
    return Services(geocoder.geocode, archive.weather)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("lanewise", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, required: str, optional: str = "") -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option in (*required.split(), *optional.split()):
            needed = option in required.split()
            subparser.add_argument(f"--{option}", required=needed, **_OPTIONS[option])
        return subparser

    online = "geocode-url weather-url geocode-rate weather-rate connections"
    learner = " ".join(
        ["trials", "search-seconds", "settings-from", *_SETTINGS_OPTIONS]
    )
    enrich = "input input-format output-format mode limit keep-gaps stores"
    command(_ingest, "input output")
    command(_enrich, "data output", f"{enrich} {online}")
    command(_load, "data output load", "stores")
    command(_train, "input output", f"input-format {learner}")
    experiment = command(_experiment, "input output", f"rows {learner}")
    experiment.add_argument("step", choices=EXPERIMENTS)
    command(_score, "input model output", "input-format")
    command(_assess, "data output", f"input model stores {online}")
    what_if = command(_what_if, "data", "model stores")
    for name in TYPED_FIELDS:
        what_if.add_argument(f"--{name.replace('_', '-')}")
    command(_run, "data output", f"stage input input-format limit {learner}")
    command(_refresh, "data stores").add_argument(
        "store", choices=["geocodes", "weather"]
    )
    command(_relabel, "data output", "stores")
    command(_import_caches, "geocode-cache weather-cache stores")
    stream = command(
        _stream, "data input output", "model stores files-per-batch interval"
    )
    stream.add_argument("job", choices=STREAMS)
    query = command(_query, "data", "output rows")
    query.add_argument(
        "name", choices=queries.by_name(), metavar="name", help="one of %(choices)s"
    )
    return parser


_SETTINGS_OPTIONS = {
    field.name.replace("_", "-"): dict(
        type=field.type, default=field.default, help="%(default)s"
    )
    for field in fields(Settings)
}
_OPTIONS = {
    "data": dict(help="folder of input tables, each named <table>.parquet"),
    "input": dict(
        help="the rows to work on, if not the usual table of the data folder"
    ),
    "output": dict(help="where to write"),
    "stores": dict(help="folder of the saved geocode and weather stores"),
    "model": dict(help="table of saved models; the newest is used"),
    "input-format": dict(choices=FORMATS, default="parquet"),
    "output-format": dict(choices=FORMATS, default="parquet"),
    "mode": dict(
        choices=MODES, default="train", help="historical or present-day economics"
    ),
    "limit": dict(type=int, help="use only this many lines, as a trial"),
    "keep-gaps": dict(
        action="store_true", help="leave numeric gaps for training to fill"
    ),
    "load": dict(
        nargs=2, action="append", metavar=("NAME", "PATH"), help="may be repeated"
    ),
    "geocode-url": dict(help="geocoding service to ask for missing places"),
    "weather-url": dict(help="weather archive to ask for missing days"),
    "geocode-rate": dict(type=float, default=1.0, help="requests per second"),
    "weather-rate": dict(type=float, default=1.0, help="requests per second"),
    "connections": dict(type=int, default=1, help="parallel requests to each service"),
    "geocode-cache": dict(help="JSON file, or folder of them"),
    "weather-cache": dict(help="JSON file, or folder of them"),
    "stage": dict(choices=STAGES, help="run only this stage"),
    "trials": dict(
        type=int, default=DEFAULT_SEARCH.trials, help="0 keeps the given settings"
    ),
    "search-seconds": dict(
        type=float, default=DEFAULT_SEARCH.seconds, help="%(default)s"
    ),
    "settings-from": dict(
        help="output folder of an earlier search, whose best settings to use"
    ),
    "files-per-batch": dict(type=int),
    "interval": dict(
        help="such as '1 minute'; without it, stop after the files that are there"
    ),
    "rows": dict(type=int, default=20, help="how many rows to show"),
    **_SETTINGS_OPTIONS,
}
