"""Codes used in legacy order headers and lines."""

from datetime import date

# order_source values identify the kind of order. All non-refund sources are sales.
SOURCE_SUBSCRIPTION = 903
SOURCE_REFUND = 904
SOURCE_ENROLLMENT = 905
SOURCE_POP_UP = 915

# order_status values. Any other status means shipped.
STATUS_UNFULFILLED = 1
STATUS_CANCELLED = 9

# Item codes for accounting adjustments: lines with a negative price that are not goods.
DISCOUNT_SKU = "Discount"
REWARD_CREDIT_SKU = "HOSTCREDIT"

# component_status values that mark a kit's head (parent) line.
KIT_HEAD_FLAGS = ("M", "P")

# Kit positions and line-level order details are only reliable from this bonus period onward.
FIRST_DETAILED_PERIOD = date(2020, 1, 1)

# Kits entered without component lines, whose revenue must stay on the head line.
SELF_CONTAINED_KIT_SKUS = ("2836", "2744", "1835")

# The placeholder kit SKU and the giveaway product name; neither generates revenue.
PLACEHOLDER_KIT_SKU = "0"
GIVEAWAY_NAME = "Perk Pack"

# Maps descriptive names to the numbered price columns. The mapping is the same for headers and lines.
PRICE_COLUMNS = {
    "retail_cents": "price_1",
    "pv_cents": "price_2",
    "taxable_cents": "price_3",
    "commissionable_cents": "price_4",
}
