"""Input table schemas for the causal inference queries."""

# One row per market (``cbsa_code``) and week. The concert week is null if the market had none.
SPEND_COLUMNS = {
    "cbsa_code": "bigint",
    "week_num": "bigint",
    "concert_week_num": "bigint",
    "total_spend": "double",
}

# One row per taxi ride. Amounts are in dollars.
RIDE_COLUMNS = {"fare": "double", "tip": "double"}
