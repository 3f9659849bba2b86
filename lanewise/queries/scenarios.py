"""What-if delivery scenarios: validation, features and predictions from the latest model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.evaluation import drift
from lanewise.model import assessment
from lanewise.model.scoring import align_features
from lanewise.model.trees import iter_model_chunks, get_latest_model
from lanewise.operators import markets, scenarios
from lanewise.operators.enrichment import Enrichment
from lanewise.plans.assess import prepare_scenarios, run_assessment, run_validation
from lanewise.plans.live import Services
from lanewise.sources.scratch import materialize, scratch_path
from lanewise.sources.tables import Tables


def assess_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, probability and penalty breakdown for each valid scenario."""
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "assessment")
    model = get_latest_model(tables.saved_models)
    return run_assessment(tables.delivery_scenarios, model, tables, output)


def assess_scenarios_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess scenarios after fetching missing lookup data from the recorded services."""
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "assessment")
    model = get_latest_model(tables.saved_models)
    services = Services.recorded(tables)
    return run_assessment(
        tables.delivery_scenarios, model, tables, output, services=services
    )


def scenario_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing geocodes and weather readings, and how many valid scenarios need each."""
    tables = Tables(spark, data_dir)
    validated = materialize(
        scenarios.validate(tables.delivery_scenarios), "validated-scenarios"
    )
    normalized = scenarios.with_country(scenarios.accepted(validated), tables)
    routed = materialize(
        scenarios.with_destination(normalized, tables), "routed-scenarios"
    )
    return scenarios.lookup_backlog(routed, tables)


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario with defaults applied, its invalid fields and its validation status."""
    requests = Tables(spark, data_dir).delivery_scenarios
    return run_validation(requests, scratch_path(spark, "validation"))


def modal_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent market and region for each country and city in the order history."""
    tables = Tables(spark, data_dir)
    return markets.modal_geography(tables.order_history, tables.country_names)


def infer_market_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each valid scenario's market and region, with their source (history or default)."""
    tables = Tables(spark, data_dir)
    with_geography = prepare_scenarios(tables.delivery_scenarios, tables).placed
    return with_geography.select(
        "scenario_id",
        "country",
        "city",
        "market",
        "market_source",
        "region",
        "region_source",
    )


def infer_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each valid scenario's department from the keywords in its category."""
    validated = scenarios.validate(Tables(spark, data_dir).delivery_scenarios)
    categories = materialize(
        validated.select("scenario_id", "category", "accepted"), "categories"
    )
    return scenarios.with_department(scenarios.accepted(categories))


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and penalties for each valid scenario."""
    features = _build_features(Tables(spark, data_dir))
    return features.selectExpr(
        "scenario_id", *schemas.FEATURES, "net_value", *schemas.PENALTIES
    )


def align_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned input value for each saved model, valid scenario and feature."""
    tables = Tables(spark, data_dir)
    features = materialize(
        _build_features(tables).select("scenario_id", *schemas.FEATURES), "features"
    )
    chunks = iter_model_chunks(tables.saved_models)
    return reduce(
        DataFrame.union,
        (align_features(features, chunk, "scenario_id") for chunk in chunks),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between the training order lines and the valid scenarios."""
    tables = Tables(spark, data_dir)
    return drift.compute_feature_drift(
        Enrichment(tables).enriched(), _build_features(tables)
    )


def scenario_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid scenario under every shipping mode and flag the fastest profitable one."""
    tables = Tables(spark, data_dir)
    return assessment.compare_modes(
        _build_features(tables), get_latest_model(tables.saved_models)
    )


def scenario_discount_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid scenario's maximum discount before it is classified as risky."""
    tables = Tables(spark, data_dir)
    return assessment.discount_limit(
        _build_features(tables), get_latest_model(tables.saved_models)
    )


def scenario_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the most negative contributions for each risky scenario."""
    tables = Tables(spark, data_dir)
    return assessment.risk_reasons(
        _build_features(tables), get_latest_model(tables.saved_models)
    )


def _build_features(tables: Tables) -> DataFrame:
    return prepare_scenarios(tables.delivery_scenarios, tables).features
