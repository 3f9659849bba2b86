"""Builders for small test inputs. All locations, figures and API responses are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise import schemas


def _make_rows(schema, *values):
    return [dict(zip(schema.names, row, strict=True)) for row in values]


LOOKUP_TABLES = {
    "country_names": _make_rows(
        schemas.COUNTRY_NAMES,
        ("Francia", "alias", "France"),
        ("Francia", "alias", "France"),
        ("Japón", "alias", "Japan"),
        ("u.s.", "abbreviation", "USA"),
        ("u.s.", "official", "Shadowed"),
        ("france", "official", "France"),
        ("somalia", "official", "Somalia"),
        ("united states", "official", "USA"),
        ("united kingdom", "official", "UK"),
        ("united kingdom", "official", "UK"),
        ("côte d'ivoire", "official", "Ivory Coast"),
        ("north arlandia", "official", "Arlandia"),
        ("north orlandia", "official", "Orlandia"),
    ),
    "geo_areas": _make_rows(
        schemas.GEO_AREAS,
        ("France", "country", 46.0, 2.0, "Europe", "Western Europe"),
        ("USA", "country", 38.0, -97.0, "USCA", None),
        ("Japan", "country", 36.0, 138.0, "Pacific Asia", "Eastern Asia"),
        ("Somalia", "country", None, None, "Africa", None),
        ("Ivory Coast", "country", None, None, "Africa", None),
        ("East Africa", "region", -3.0, 36.0, None, None),
        ("South of  USA", "region", 32.0, -95.0, None, None),
        ("Africa", "market", 7.0, 20.0, None, "West Africa"),
    ),
    "country_stats": _make_rows(
        schemas.COUNTRY_STATS,
        ("France", 2018, 45300.0, 3.84, 1.8, "EU"),
        ("France", 2026, 50000.0, 3.9, 6.0, "EU"),
        ("USA", 2018, 62800.0, 3.89, 2.4, "NAFTA"),
        ("Somalia", 2018, 500.0, 1.5, 5.0, "AFRICA"),
        ("Japan", 2026, 51000.0, 4.0, 1.0, "USMCA"),
    ),
    "fuel_prices": _make_rows(
        schemas.FUEL_PRICES,
        (2018, 1, 69.08),
        (2018, 2, 65.32),
        (2018, 7, 74.35),
        (2016, 1, 30.7),
    ),
}


def make_line(line_id, **overrides):
    return {
        "line_id": line_id,
        "order_id": 1,
        "payment_type": "DEBIT",
        "shipping_mode": "Standard Class",
        "category": "Electronics",
        "region": "Western Europe",
        "city": "Paris",
        "country": "Francia",
        "market": "Europe",
        "segment": "Consumer",
        "department": "Technology",
        "quantity": 1,
        "unit_price": 500.0,
        "discount_rate": 0.1,
        "origin_lat": 40.71,
        "origin_lon": -74.0,
        "scheduled_days": 4,
        "order_time": "1/15/2018 9:05",
        "item_total": 450.0,
        "order_profit": 20.0,
        "remark": None,
        **overrides,
    }


def make_scenario(scenario_id, **fields):
    return {
        "scenario_id": scenario_id,
        "requested_at": datetime(2026, 1, 15, 23, 59),
        **fields,
    }


def geocode(city_key, country_key, lat, lon):
    return {"city_key": city_key, "country_key": country_key, "lat": lat, "lon": lon}


def make_reading(lat, lon, obs_date, temp_c, rain_mm):
    key = {
        "lat_e4": round(lat * 10_000),
        "lon_e4": round(lon * 10_000),
        "obs_date": obs_date,
    }
    return {**key, "temp_c": temp_c, "rain_mm": rain_mm}


def make_geocode_reply(reply_id, city, country, body, status=200, minute=0):
    return {
        "city": city,
        "country": country,
        **_make_reply(reply_id, body, status, minute),
    }


def make_weather_reply(reply_id, lat, lon, obs_date, body, status=200, minute=0):
    return {
        "lat": lat,
        "lon": lon,
        "obs_date": obs_date,
        **_make_reply(reply_id, body, status, minute),
    }


def make_geocode_body(lat, lon):
    return f'[{{"lat": "{lat}", "lon": "{lon}"}}]'


def make_weather_body(temp_c, rain_mm):
    return (
        f'{{"daily": {{"temperature_2m_mean": [{temp_c}], "rain_sum": [{rain_mm}]}}}}'
    )


def scores(run_id, split_name, pairs, fold=None):
    """Build held-out score rows from (label, probability) pairs."""
    run_fields = {"run_id": run_id, "split_name": split_name, "fold": fold}
    first_id = (fold or 0) * 1_000_000
    return [
        {
            **run_fields,
            "shipment_id": shipment_id,
            "label": int(label),
            "probability": float(probability),
        }
        for shipment_id, (label, probability) in enumerate(pairs, first_id)
    ]


def model(model_id, features, trees, threshold=None, base_margin=0.2):
    """Build a model record. Each tree is a leaf (value, cover) or a split (feature, rule, yes, no)."""
    nodes = []

    def add_subtree(tree_id, node_id, subtree):
        node = {
            **dict.fromkeys(schemas.MODEL_NODE.names),
            "tree": tree_id,
            "node": node_id,
        }
        if len(subtree) == 2:
            node["leaf"], node["cover"] = subtree
        else:
            feature, rule, yes_branch, no_branch = subtree
            node.update(
                feature=feature, yes_node=2 * node_id + 1, no_node=2 * node_id + 2
            )
            node["levels" if isinstance(rule, list) else "cut"] = rule
            node["cover"] = add_subtree(tree_id, node["yes_node"], yes_branch)
            node["cover"] += add_subtree(tree_id, node["no_node"], no_branch)
            node["gain"] = node["cover"] / 4
        nodes.append(node)
        return node["cover"]

    for tree_id, tree in enumerate(trees):
        add_subtree(tree_id, 0, tree)
    feature_rows = _make_rows(schemas.MODEL_FEATURE, *features)
    metadata = {
        "model_id": model_id,
        "threshold": threshold,
        "base_margin": base_margin,
    }
    return {**metadata, "features": feature_rows, "nodes": nodes}


def write_table(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        schema = getattr(schemas, name.replace("recordings", "replies").upper())
        write_table(Path(data_dir) / f"{name}.parquet", rows, schema)
    return str(data_dir)


def _make_reply(reply_id, body, status, minute):
    fetched_at = datetime(2026, 3, 1, 12, minute)
    return {
        "reply_id": reply_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }
