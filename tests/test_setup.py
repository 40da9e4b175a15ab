from datetime import date

import pytest

from feelift import ExperimentConfig
from feelift.queries import setup
from tests.marketplace import (
    ENTITY_ID,
    SCHEME_IDS,
    make_box,
    collect_as_dict,
    make_setup_row,
    zone,
)


def test_target_group_numbering_skips_groups_without_vendors(market):
    market.rows["experiment_setups"] += [
        make_setup_row(1, [], {}),
        make_setup_row(6, [None], {}),
        make_setup_row(7, None, {}),
        make_setup_row(30, ["a", "a", None], {}),
    ]
    assert collect_as_dict(
        market.run(setup.target_groups), "vendor_group_id vendor_code", "tg_name"
    ) == {
        (5, "a"): "TG1",
        (9, "b"): "TG2",
        (30, "a"): "TG3",
    }


def test_zone_polygons_include_only_active_test_zones_and_keep_duplicates(market):
    market.rows["experiment_setups"][0]["zone_ids"] = [1, 2, 3, 4, None]
    square = make_box(0, 0, 1, 1)
    market.zones += [
        zone(1, square),
        zone(2, square, active=False),
        zone(3, square, active=None),
    ]
    market.zones += [zone(4), zone(5, square)]
    polygons = market.run(setup.zone_polygons).collect()
    assert sorted((row.zone_id, row.zone_shape is None) for row in polygons) == [
        (1, False),
        (1, False),
        (4, True),
    ]


def test_active_entities_exclude_non_marketplaces_and_entities_without_orders(market):
    entities_with_orders = ["DN", "DNX", "DN_A", "ODR", "odr", "XODR", "FP_DE", "TB_SA"]
    market.platforms += [
        {"entity_id": entity} for entity in [*entities_with_orders, "IDLE", None]
    ]
    for order_id, entity in enumerate(
        [*entities_with_orders, ENTITY_ID, ENTITY_ID, "UNLISTED"]
    ):
        market.order(order_id, entity_id=entity)
    assert set(
        collect_as_dict(market.run(setup.active_entities), "entity_id", "region")
    ) == {"DN", "odr", "XODR", ENTITY_ID}


def test_configured_scheme_combinations_override_setup_schemes(market):
    market.order(1, scheme_id=77)
    market.order(2)
    tables = market.tables(scheme_combinations=["TG1 | Control | 77"])
    assert collect_as_dict(tables.valid_schemes, "combination", "scheme_id") == {
        "TG1 | Control | 77": 77
    }
    assert collect_as_dict(tables.clean_orders, "order_id", "scheme_id") == {1: 77}


@pytest.mark.parametrize(
    "choice",
    [
        {"entities": ["BB_YY"]},
        {"countries": ["yy"]},
        {"test_ids": [2]},
        {"test_names": ["second"]},
    ],
)
def test_experiments_can_be_filtered_by_entity_country_id_or_name(market, choice):
    second_experiment = {
        "entity_id": "BB_YY",
        "country_code": "yy",
        "test_id": 2,
        "test_name": "second",
    }
    market.rows["experiment_setups"].append(
        make_setup_row(1, ["x"], SCHEME_IDS["a"], **second_experiment)
    )
    assert collect_as_dict(
        market.tables(**choice).target_groups, "vendor_code", "tg_name"
    ) == {"x": "TG1"}


def test_config_rejects_invalid_parameters():
    with pytest.raises(TypeError, match="entities"):
        ExperimentConfig(entities="AA_ZZ")
    with pytest.raises(ValueError, match="after"):
        ExperimentConfig(start_date=date(2022, 7, 1))
