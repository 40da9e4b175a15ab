"""Constants and key columns shared by all analysis tables."""

CONTROL = "Control"

# Values of target_group besides TG1, TG2, ...
NON_TARGET_GROUP = "Non_TG"  # vendors that are not in any target group
UNKNOWN_VENDOR_GROUP = "Unknown"  # events that occur before a vendor is selected
TREATMENT_SCOPE = "TS"  # all activity exposed to a target-group vendor
EXPERIMENT_SCOPE = "TGx_Non_TG"  # target-group and non-target-group vendors combined

OTHER_TARGET_GROUPS = "TG*"  # wildcard in a scope sort order: all unlisted target groups, sorted by number

# Values of event_action, in funnel order.
SHOP_LIST_EVENT = "shop_list.loaded"
SHOP_PAGE_EVENT = "shop_details.loaded"
CHECKOUT_EVENT = "checkout.loaded"
PURCHASE_EVENT = "transaction"

LIST_PAGE_ENDPOINT = (
    "MultipleFee"  # pricing endpoint that quotes a list of vendors in one call
)
COMPLETED_STATUS = "completed"  # delivery_status of a delivered order

DATE_COL = "created_date"
SESSION_ID_COL = "events_ga_session_id"
PRICING_SESSION_ID_COL = "ga_dps_session_id"
DEVICE_ID_COL = "perseus_client_id"

EXPERIMENT_KEYS = ["entity_id", "experiment_id"]
VARIANT_KEYS = [*EXPERIMENT_KEYS, "variant"]
GROUP_VARIANT_KEYS = [*EXPERIMENT_KEYS, "target_group", "variant"]
