"""Rule-based labels. The first rule that holds wins; a NULL comparison never holds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: list[tuple[Column, str]], default: str) -> Column:
    """Chain ``(condition, label)`` pairs into one CASE expression."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def zscore_status(z: Column) -> Column:
    return classify([(z > 1.5, "Significantly Above Normal"), (z > 0.5, "Above Normal"),
                     (z < -1.5, "Significantly Below Normal"), (z < -0.5, "Below Normal")],
                    "Normal Range")


def yield_signal(spread: Column) -> Column:
    return classify([(spread < 0, "🔴 INVERTED - Recession Signal"),
                     (spread < 0.25, "🟡 WARNING - Flat Curve"),
                     (spread < 0.75, "🟢 NORMAL")],
                    "🟢 STEEP - Growth Signal")


def inflation_status(cpi_yoy: Column) -> Column:
    return classify([(cpi_yoy > 4, "🔴 High Inflation"), (cpi_yoy > 2.5, "🟡 Above Target"),
                     (cpi_yoy >= 1.5, "🟢 Near Target")],
                    "🔵 Low Inflation")


def labor_status(unemployment: Column, claims: Column) -> Column:
    return classify([((unemployment < 4) & (claims < 250000), "🟢 Strong"),
                     ((unemployment < 5) & (claims < 300000), "🟡 Moderate")],
                    "🔴 Weak")


def consumer_status(sentiment: Column, retail_yoy: Column) -> Column:
    return classify([((sentiment > 80) & (retail_yoy > 3), "🟢 Confident"),
                     ((sentiment > 60) & (retail_yoy > 0), "🟡 Cautious")],
                    "🔴 Pessimistic")


def cycle_phase(gdp: Column, unemployment: Column, inflation: Column, spread: Column) -> Column:
    return classify([((gdp > 2) & (unemployment < 4.5) & (inflation < 3), "EXPANSION"),
                     ((gdp > 0) & (gdp < 1.5) & (spread < 0.5), "LATE CYCLE"),
                     ((gdp < 0) | (unemployment > 6), "RECESSION"),
                     ((gdp > 3) & (unemployment > 5), "EARLY RECOVERY")],
                    "MID CYCLE")


def negative_strength(r: Column) -> Column:
    return classify([(r < -0.5, "Strong Negative"), (r < -0.2, "Moderate Negative"),
                     (r < 0.2, "Weak")], "Positive")


def positive_strength(r: Column) -> Column:
    return classify([(r > 0.5, "Strong Positive")], "Moderate")
