"""Column names shared by every stage of the panel."""

# The eight panel measures, in panel column order.  Later stages treat this order as the
# feature order of the regressors, so it must not change.
MEASURES = [
    "gdp",
    "annual_co2_emissions_tonnes_log",
    "import_trade_sum_usd_log",
    "import_weight_sum_kg_log",
    "import_quantity_sum_log",
    "export_trade_sum_usd_log",
    "export_weight_sum_kg_log",
    "export_quantity_sum_log",
]

PANEL_KEYS = ["country", "year"]
PANEL_COLUMNS = PANEL_KEYS + MEASURES

# Unlogged yearly trade sums, one per flow and quantity, in panel order.
TRADE_SUMS = [
    "import_trade_sum_usd",
    "import_weight_sum_kg",
    "import_quantity_sum",
    "export_trade_sum_usd",
    "export_weight_sum_kg",
    "export_quantity_sum",
]

# The trade quantities summed per flow, in the order of TRADE_SUMS.
TRADE_QUANTITIES = ["trade_usd", "weight_kg", "quantity"]

# Flows that enter the panel; re-exports and re-imports do not.
IMPORT = "Import"
EXPORT = "Export"

# The three forecast bands.
BANDS = ["yhat", "yhat_lower", "yhat_upper"]

# Panel sources as named in extents.
SOURCES = ["gdp", "emissions", "imports", "exports"]


def features_of(target: str) -> list[str]:
    """The seven measures that predict ``target``, in panel order."""
    if target not in MEASURES:
        raise ValueError(f"unknown measure {target!r}")
    return [m for m in MEASURES if m != target]
