"""Derived batted-ball features as native column expressions (no Python on executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions.text import nan_to_null


def flag(condition: Column) -> Column:
    """A comparison that is false, never null, when its input is missing."""
    return F.coalesce(condition, F.lit(False))


def inside_pitch(px: Column) -> Column:
    return flag(nan_to_null(px) < F.lit(presets.INSIDE_PX_BELOW))


def high_pitch(pz: Column) -> Column:
    return flag(nan_to_null(pz) > F.lit(presets.HIGH_PZ_ABOVE))


def low_pitch(pz: Column) -> Column:
    return flag(nan_to_null(pz) < F.lit(presets.LOW_PZ_BELOW))


def pitch_category(pitch_type: Column) -> Column:
    """Exact-match pitch type to category; anything else, null included, is Other."""
    expr = None
    for name, members in presets.PITCH_CATEGORIES:
        cond = pitch_type.isin(list(members))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(presets.OTHER_CATEGORY))


def swing_efficiency_ratio(bat_speed: Column, swing_length: Column) -> Column:
    """Bat speed per foot of swing length; null when an input is missing or the length is 0."""
    b = nan_to_null(bat_speed)
    s = nan_to_null(swing_length)
    ratio = F.try_divide(b, s)
    return F.when(s != F.lit(0.0), F.when(F.abs(ratio) < F.lit(float("inf")), ratio))


def speed_differential(bat_speed: Column, pitch_velocity: Column) -> Column:
    """Bat speed minus pitch velocity; null when either is missing."""
    return nan_to_null(bat_speed) - nan_to_null(pitch_velocity)


def grouped_outcome(result: Column) -> Column:
    """Exact-match play result to outcome class; unlisted results pass through unchanged."""
    expr = None
    for name, members in presets.OUTCOME_GROUPS:
        cond = result.isin(list(members))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(result)


def rule_class(pitch_velocity: Column, swing_length: Column, bat_speed: Column,
               inside: Column, high: Column, low: Column, efficiency: Column) -> Column:
    """Baseline rules, first match wins; a comparison with a missing value is false."""
    pv, sl, bs, eff = (nan_to_null(c) for c in (pitch_velocity, swing_length, bat_speed, efficiency))
    home_run = flag((pv > presets.RULE_HOME_RUN_MIN_VELOCITY) & inside
                    & (sl > presets.RULE_HOME_RUN_MIN_SWING_LENGTH))
    extra_base = flag((bs > presets.RULE_EXTRA_BASE_MIN_BAT_SPEED)
                      & (eff > presets.RULE_EXTRA_BASE_MIN_EFFICIENCY))
    single = flag((bs > presets.RULE_SINGLE_MIN_BAT_SPEED) & ~high & ~low)
    return (F.when(home_run, F.lit("Home Run"))
            .when(extra_base, F.lit("Extra-Base Hit"))
            .when(single, F.lit("Single"))
            .otherwise(F.lit("Out")))


def rule_probabilities(chosen: Column, labels=presets.CLASS_LABELS) -> Column:
    """One probability per class in label order: 0.6 for the chosen class, 0.4/3 for each other."""
    other = (1.0 - presets.RULE_CHOSEN_PROBABILITY) / (len(labels) - 1)
    return F.array(*[
        F.when(chosen == F.lit(label), F.lit(presets.RULE_CHOSEN_PROBABILITY)).otherwise(F.lit(other))
        for label in labels
    ])


def percent_text(probability: Column) -> Column:
    """Probability as a percentage with two decimals, e.g. 41.52%.

    ``format_number`` rounds the exact binary value half-to-even, as printf-style formatting does;
    its thousands separators are removed.
    """
    digits = F.regexp_replace(F.format_number(probability * F.lit(100.0), 2), ",", "")
    return F.concat(digits, F.lit("%"))


def unknown_class_label(index: Column) -> Column:
    return F.format_string("Unknown Outcome (Class %d)", index)


def decode_label(labels: Column, index: Column) -> Column:
    """Element ``index`` (0-based) of a label array, or an explicit unknown-class name."""
    name = F.when((index >= 0) & (index < F.size(labels)), F.get(labels, index))
    return F.coalesce(name, unknown_class_label(index))
