"""The thirteen headline indicators, report cut-offs and column maps."""

# Headline series ids, in catalog order.
FIXED_SERIES = ("GDP", "INDPRO", "UNRATE", "ICSA", "PAYEMS", "CPIAUCSL", "PCEPI",
                "FEDFUNDS", "T10Y2Y", "DGS10", "UMCSENT", "RSXFS", "HOUST")

# Wide dashboard columns: output name -> (series id, measure column).
DASHBOARD_COLUMNS = {
    "gdp_growth_yoy": ("GDP", "yoy_change"),
    "unemployment_rate": ("UNRATE", "value"),
    "inflation_yoy": ("CPIAUCSL", "yoy_change"),
    "fed_funds_rate": ("FEDFUNDS", "value"),
    "consumer_sentiment": ("UMCSENT", "value"),
    "housing_starts": ("HOUST", "value"),
    "retail_sales_yoy": ("RSXFS", "yoy_change"),
    "industrial_prod_yoy": ("INDPRO", "yoy_change"),
    "yield_curve_spread": ("T10Y2Y", "value"),
    "jobless_claims": ("ICSA", "value"),
}

# Named relationships of the correlation report: name -> ((series, measure), (series, measure)).
REPORT_CORRELATIONS = {
    "Unemployment vs Sentiment": (("UNRATE", "value"), ("UMCSENT", "value")),
    "Fed Rate vs Inflation": (("FEDFUNDS", "value"), ("CPIAUCSL", "yoy_change")),
    "Sentiment vs Retail Sales": (("UMCSENT", "value"), ("RSXFS", "yoy_change")),
}

INGEST_START = "2000-01-01"
DASHBOARD_SINCE = "2010-01-01"
CORRELATION_SINCE = "2010-01-01"
MONTHLY_DASHBOARD_SINCE = "2015-01-01"
RECENT_SINCE = "2020-01-01"
CYCLE_MONTHS_SINCE = "2000-01-01"
CYCLE_ANCHOR = "UNRATE"
YIELD_SPREAD = "T10Y2Y"

# Display headings of the analysis reports, by report and output column.
REPORT_HEADINGS = {
    "snapshot_report": {"indicator": "Indicator", "current_value": "Current Value", "units": "Units",
                        "mom_change_pct": "MoM Change %", "yoy_change_pct": "YoY Change %", "status": "Status",
                        "as_of": "As Of"},
    "yield_curve_report": {"observation_date": "Date", "yield_spread": "Yield Spread", "signal": "Signal",
                           "avg_3m": "3M Average"},
    "inflation_report": {"observation_date": "Date", "cpi_yoy": "CPI YoY %", "pce_yoy": "PCE YoY %",
                         "fed_funds": "Fed Funds %", "real_rate": "Real Rate", "status": "Inflation Status"},
    "labor_report": {"observation_date": "Date", "unemployment": "Unemployment %", "weekly_claims": "Weekly Claims",
                     "payroll_mom": "Payroll MoM %", "status": "Labor Market"},
    "consumer_report": {"observation_date": "Date", "sentiment": "Consumer Sentiment",
                        "retail_yoy": "Retail Sales YoY %", "housing_starts": "Housing Starts (K)",
                        "status": "Consumer Health"},
    "cycle_report": {"phase": "Economic Cycle Phase", "gdp_growth": "GDP Growth %", "unemployment": "Unemployment %",
                     "inflation": "Inflation %", "yield_spread": "Yield Spread", "sentiment": "Consumer Sentiment"},
    "correlation_report": {"relationship": "Relationship", "correlation": "Correlation", "strength": "Strength"},
}
