"""Domain constants for batted balls: column lists, category maps, scoring rules and model presets.

Every value that decides a result is stated here once, in natural order, so that operators stay
generic and take these lists as arguments.
"""

from __future__ import annotations

# Pitch types grouped into categories; any other value, null included, is "Other".
FASTBALL_TYPES = ("4-Seam Fastball", "2-Seam Fastball", "Cutter", "Sinker", "Split-Finger", "Fastball")
BREAKING_TYPES = ("Slider", "Sweeper", "Curveball", "Knuckle Curve", "Slurve")
OFFSPEED_TYPES = ("Changeup", "Forkball", "Eephus")
PITCH_CATEGORIES = (
    ("Fastball", FASTBALL_TYPES),
    ("Breaking", BREAKING_TYPES),
    ("Offspeed", OFFSPEED_TYPES),
)
OTHER_CATEGORY = "Other"

# Detailed play results grouped into the four outcome classes; unlisted results pass through.
OUTCOME_GROUPS = (
    ("Single", ("Single",)),
    ("Extra-Base Hit", ("Double", "Triple")),
    ("Home Run", ("Home Run",)),
    ("Out", (
        "Field Out", "Force Out", "Fielder's Choice Out", "Double Play", "Grounded Into Double Play",
        "Sac Fly Double Play", "Triple Play", "Sac Fly", "Fielder's Choice", "Field Error",
    )),
)

# The four outcome classes in label order (sorted by code point).
CLASS_LABELS = ("Extra-Base Hit", "Home Run", "Out", "Single")

# Raw columns dropped by cleaning (pitch movement), as identity, and as outcome leakage.
MOVEMENT_COLUMNS = (
    "downward_movement_w_gravity_in", "glove_arm_side_movement_in",
    "vertical_movement_w_o_gravity_in", "movement_toward_away_from_batter_in",
)
IDENTITY_COLUMNS = ("rk", "player", "team", "game_date", "vs", "season")
LEAKAGE_COLUMNS_RAW = ("ev_mph", "adj_ev_mph", "la", "dist_ft", "xwoba")
LEAKAGE_COLUMNS = ("ev", "adj_ev", "launch_angle", "hit_distance", "xwoba")

# Raw column name -> model column name (22 entries).
RENAME_MAP = {
    "pitch_mph": "pitch_velocity",
    "perceived_velocity": "perceived_velocity",
    "spin_rate_rpm": "spin_rate",
    "vertical_release_pt_ft": "vertical_release",
    "horizontal_release_pt_ft": "horizontal_release",
    "extension_ft": "extension",
    "arm_angle": "arm_angle",
    "px_ft": "px",
    "pz_ft": "pz",
    "ev_mph": "ev",
    "adj_ev_mph": "adj_ev",
    "bat_speed": "bat_speed",
    "la": "launch_angle",
    "dist_ft": "hit_distance",
    "swing_length_ft": "swing_length",
    "pitch_type": "pitch_type",
    "player": "player",
    "team": "team",
    "vs": "opponent",
    "game_date": "game_date",
    "xwoba": "xwoba",
    "result": "result",
}

# The eleven measurements parsed as numbers after renaming.
MEASUREMENT_COLUMNS = (
    "pitch_velocity", "perceived_velocity", "spin_rate", "vertical_release", "horizontal_release",
    "extension", "arm_angle", "px", "pz", "bat_speed", "swing_length",
)

# Numeric model features, in encoded-slot order.
NUMERIC_FEATURES = (
    "pitch_velocity", "perceived_velocity", "spin_rate", "vertical_release", "horizontal_release",
    "extension", "px", "pz", "arm_angle", "bat_speed", "swing_length",
    "swing_efficiency_ratio", "speed_differential",
)
BOOLEAN_FEATURES = ("inside_pitch", "high_pitch", "low_pitch")
# Categorical model features, in encoded-slot order.
CATEGORICAL_FEATURES = ("pitch_type", "inside_pitch", "high_pitch", "low_pitch", "pitch_category")
# Features described per outcome: the numeric ones, then the flags as 0/1.
DESCRIBED_FEATURES = NUMERIC_FEATURES + BOOLEAN_FEATURES
MISSING_CATEGORY = "missing"

# Columns of the processed feature table, in order.
PROCESSED_COLUMNS = (
    "pitch_velocity", "perceived_velocity", "spin_rate", "vertical_release", "horizontal_release",
    "extension", "px", "pz", "arm_angle", "bat_speed", "swing_length", "pitch_type",
    "inside_pitch", "high_pitch", "low_pitch", "pitch_category", "swing_efficiency_ratio",
    "speed_differential", "result", "result_original",
)

# Plate-location thresholds (feet): inside is px < 0, high is pz > 3.2, low is pz < 2.0.
INSIDE_PX_BELOW = 0.0
HIGH_PZ_ABOVE = 3.2
LOW_PZ_BELOW = 2.0

# Baseline scoring rules, first match wins; the chosen class gets 0.6 and the others share 0.4.
RULE_HOME_RUN_MIN_VELOCITY = 95.0
RULE_HOME_RUN_MIN_SWING_LENGTH = 7.0
RULE_EXTRA_BASE_MIN_BAT_SPEED = 80.0
RULE_EXTRA_BASE_MIN_EFFICIENCY = 12.0
RULE_SINGLE_MIN_BAT_SPEED = 75.0
RULE_CHOSEN_PROBABILITY = 0.6

# Inclusive input ranges of the scoring form, in check order.
REQUEST_RANGES = (
    ("pitch_velocity", 70.0, 105.0),
    ("perceived_velocity", 70.0, 105.0),
    ("spin_rate", 1000.0, 3500.0),
    ("px", -2.0, 2.0),
    ("pz", 0.5, 5.0),
    ("vertical_release", 3.0, 7.0),
    ("horizontal_release", -3.0, 3.0),
    ("extension", 5.0, 8.0),
    ("arm_angle", 0.0, 90.0),
    ("bat_speed", 60.0, 95.0),
    ("swing_length", 4.0, 10.0),
)
# Pitch types the scoring form offers.
REQUEST_PITCH_TYPES = (
    "4-Seam Fastball", "2-Seam Fastball", "Cutter", "Sinker", "Slider", "Curveball", "Changeup",
    "Sweeper", "Split-Finger",
)

# Cleaning thresholds.
SPARSE_NULL_SHARE = 0.95
MIN_ROWS_PER_CLASS = 5
SELECTION_THRESHOLD = 0.9
SEED = 42
TEST_SHARE = 0.2

# Baseline model presets (trees, depth, rate and the family's own options).
MODEL_FAMILIES = ("random_forest", "xgboost", "lightgbm", "catboost")
FAMILY_ALIASES = {"light_gbm": "lightgbm"}
BASELINE_PARAMS = {
    "random_forest": {
        "n_estimators": 200, "max_depth": 30, "min_samples_leaf": 2, "min_samples_split": 5,
        "max_features": "sqrt", "bootstrap": True, "class_weight": "balanced",
    },
    "xgboost": {
        "n_estimators": 200, "max_depth": 10, "learning_rate": 0.1, "subsample": 0.8,
        "colsample_bytree": 0.8, "min_child_weight": 3, "gamma": 0.2, "reg_alpha": 0.1, "reg_lambda": 1.0,
    },
    "lightgbm": {
        "n_estimators": 200, "max_depth": 10, "learning_rate": 0.1, "num_leaves": 50,
        "subsample": 0.8, "colsample_bytree": 0.8, "reg_alpha": 0.1, "reg_lambda": 1.0,
    },
    "catboost": {"n_estimators": 200, "max_depth": 8, "learning_rate": 0.1, "l2_leaf_reg": 3.0},
}

# Search ranges per family: (name, kind, low, high) with kind int, real, log or choice.
SEARCH_SPACES = {
    "random_forest": (
        ("n_estimators", "int", 50, 500),
        ("max_depth", "int", 5, 30),
        ("min_samples_leaf", "int", 1, 10),
        ("min_samples_split", "int", 2, 20),
        ("max_features", "choice", ("sqrt", "log2", "all"), None),
    ),
    "xgboost": (
        ("n_estimators", "int", 50, 500),
        ("max_depth", "int", 3, 15),
        ("learning_rate", "log", 0.01, 0.3),
        ("subsample", "real", 0.5, 1.0),
        ("colsample_bytree", "real", 0.5, 1.0),
        ("min_child_weight", "int", 1, 10),
        ("gamma", "real", 0.0, 1.0),
        ("reg_alpha", "real", 0.0, 5.0),
        ("reg_lambda", "real", 0.0, 5.0),
    ),
    "lightgbm": (
        ("n_estimators", "int", 50, 500),
        ("max_depth", "int", 3, 15),
        ("learning_rate", "log", 0.01, 0.3),
        ("num_leaves", "int", 20, 150),
        ("subsample", "real", 0.5, 1.0),
        ("colsample_bytree", "real", 0.5, 1.0),
        ("reg_alpha", "real", 0.0, 5.0),
        ("reg_lambda", "real", 0.0, 5.0),
    ),
    "catboost": (
        ("n_estimators", "int", 50, 500),
        ("max_depth", "int", 3, 10),
        ("learning_rate", "log", 0.01, 0.3),
        ("l2_leaf_reg", "real", 1.0, 10.0),
    ),
}
