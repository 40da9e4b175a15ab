import pytest

from feelift import ExperimentConfig
from feelift.queries import reports
from feelift.terms import SHOP_PAGE_EVENT
from tests.marketplace import collect_as_dict

SCOPE_COLUMNS_TEMPLATE = (
    "{0}_control {0}_var1 delta_pct_v1_c_{0} delta_abs_v1_c_{0} p_val_v1_c_{0} "
    + ("{0}_var2 delta_pct_v2_c_{0} delta_abs_v2_c_{0} p_val_v2_c_{0}")
)
SCOPES = ("non_tg", "tg1", "tg2", "tg3", "tg4", "ts", "tgx_non_tg")
WIDE_REPORT_COLUMNS = [
    "entity_id",
    "experiment_id",
    "variable",
    *" ".join(map(SCOPE_COLUMNS_TEMPLATE.format, SCOPES)).split(),
]


@pytest.fixture
def two_orders(market):
    market.order(1, gmv_local=20.0)
    market.order(2, variant="Variation2", gmv_local=25.0)
    return market


def test_wide_report_pivots_scopes_and_variants_into_columns(two_orders):
    wide_df = two_orders.run(reports.kpi_report_wide)
    assert wide_df.columns == WIDE_REPORT_COLUMNS and len(WIDE_REPORT_COLUMNS) == 66
    expected_tg1 = (20.0, None, None, None, None, 25.0, 0.25, 5.0, 0.3173)
    assert (
        collect_as_dict(wide_df, "variable", SCOPE_COLUMNS_TEMPLATE.format("tg1"))[
            "avg_gmv_local"
        ]
        == expected_tg1
    )
    assert (
        collect_as_dict(wide_df, "variable", SCOPE_COLUMNS_TEMPLATE.format("tg2"))[
            "avg_gmv_local"
        ]
        == (None,) * 9
    )


def test_report_layout_matches_configured_groups_and_variants(market):
    market.session("s", (SHOP_PAGE_EVENT, "b"))
    config = ExperimentConfig(variants=["Control", "Variation3"], report_groups=["TG2"])
    report_df = market.run(reports.cvr_report, config).filter("variable = 'users'")
    assert report_df.columns[4:] == [
        "control",
        "var3",
        "delta_pct_v3_c",
        "delta_abs_v3_c",
        "p_val_v3_c",
    ]
    assert collect_as_dict(report_df, "target_group", "control") == {
        "Non_TG": None,
        "TG2": 1,
        "TS": 1,
        "TGx_Non_TG": 1,
    }
