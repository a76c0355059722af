"""Scorecards that people can read: points for every attribute of a row, which add up to the row's score.

An attribute is a value of a category, a bin (lo, hi] of a number, or a missing
value. The card has one row per attribute, so its size depends on bins and
categories, never on the rows scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partyframe.models.mllib_logistic import fit_l2_logistic
from partyframe.operators.features import bin_number, bin_woe, fit_chimerge, woe_table

CARD = "feature string, bin_no int, lo double, hi double, value string, woe double, points double"
BASE = "base"


def fit_attributes(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], label: str, bins: int) -> list[dict]:
    """The attributes in ``rows`` with their weight of evidence, which is None if the label has one class.

    Numbers get up to ``bins`` supervised bins that cover every number. ``bin_no``
    is 0 for missing values, which are an attribute if there are any, and else counts
    from 1, for categories in the order of their values.
    """
    found = []
    with ThreadPoolExecutor() as side_by_side:
        binned = list(side_by_side.map(lambda c: fit_chimerge(rows, c, label, bins), numbers))
    for c, fitted in zip(numbers, binned):
        woe = bin_woe(fitted)
        found += [{"feature": c, "bin_no": b["bin_no"], "lo": b["lo"], "hi": b["hi"], "value": None, "woe": woe[b["bin_no"]]} for b in fitted]
    groups = woe_table(rows, categories, label).collect()
    for c in categories:
        woe = {r["value"]: r["woe"] for r in groups if r["feature"] == c}
        values = sorted(v for v in woe if v is not None)
        numbered = [(0, None)] * (None in woe) + list(enumerate(values, 1))
        found += [{"feature": c, "bin_no": n, "lo": None, "hi": None, "value": v, "woe": woe[v]} for n, v in numbered]
    return found


def of_attribute(card: Sequence[dict], feature: str, what: str) -> Column:
    """``what`` (woe or points) of the attribute that a row has; 0 for one that the card lacks."""
    own = [r for r in card if r["feature"] == feature]
    numbered = {r["bin_no"]: F.lit(r[what]).cast("double") for r in own}
    if any(r["bin_no"] > 0 and r["value"] is None for r in own):
        place = bin_number(F.col(feature).cast("double"), own)
    else:
        values = [x for r in own if r["bin_no"] > 0 for x in (F.lit(r["value"]), F.lit(r["bin_no"]))]
        place = F.when(F.col(feature).isNull(), F.lit(0))
        place = place.otherwise(F.try_element_at(F.create_map(*values), F.col(feature))) if values else place
    if not numbered:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(F.create_map(*[x for n, v in numbered.items() for x in (F.lit(n), v)]), place), F.lit(0.0))


def fit_card(
    rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], label: str, l2: float,
    bins: int = 4, base_odds: float = 20.0, base_score: float = 600.0, pdo: float = 20.0,
) -> DataFrame:
    """Points per attribute from a logistic model of the label on the features' weight of evidence.

    The points of a row's attributes and those of the feature ``base`` add up to what
    ``scorecard_points`` gives for the model's probability. Without rows of both classes the card is empty.
    """
    spark = rows.sparkSession
    card = fit_attributes(rows, numbers, categories, label, bins)
    if any(r["woe"] is None for r in card) or not card:
        return spark.createDataFrame([], CARD)
    features = [*numbers, *categories]
    model = fit_l2_logistic(rows.select(label, *[of_attribute(card, c, "woe").alias(c) for c in features]), features, label, l2)
    per_unit = -pdo / math.log(2)
    base = base_score + per_unit * (model.intercept + math.log(base_odds))
    points = [(*r.values(), per_unit * model.weights[r["feature"]] * r["woe"]) for r in card]
    return spark.createDataFrame([(BASE, 0, None, None, None, None, base), *points], CARD)


def total_points(card: DataFrame) -> Column:
    """A row's points under a card; null if the card is empty."""
    rows = [r.asDict() for r in card.collect()]
    base = [r["points"] for r in rows if r["feature"] == BASE]
    if not base:
        return F.lit(None).cast("double")
    return sum((of_attribute(rows, c, "points") for c in sorted({r["feature"] for r in rows} - {BASE})), F.lit(base[0]))
