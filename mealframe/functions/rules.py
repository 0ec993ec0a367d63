"""Domain constants: tracked nutrients, diet and allergen rules, slot shares,
target-formula factors, grocery prices and units.

Every table here is small and fixed; operators turn them into literal maps or
tiny DataFrames that Spark broadcasts with a known size.
"""

from __future__ import annotations

# Tracked nutrient ids of the food-composition data and the column each becomes.
TRACKED_NUTRIENTS: list[tuple[int, str]] = [
    (1008, "energy_kcal"),
    (1003, "protein_g"),
    (1004, "fat_g"),
    (1005, "carbs_g"),
    (1079, "fiber_g"),
    (2000, "sugars_g"),
    (1093, "sodium_mg"),
    (1087, "calcium_mg"),
    (1089, "iron_mg"),
    (1114, "vitamin_d_ug"),
    (1162, "vitamin_c_mg"),
    (1175, "vitamin_b6_mg"),
    (1178, "vitamin_b12_ug"),
    (1109, "vitamin_e_mg"),
    (1106, "vitamin_a_ug"),
    (1092, "potassium_mg"),
    (1091, "phosphorus_mg"),
    (1090, "magnesium_mg"),
    (1095, "zinc_mg"),
    (1253, "cholesterol_mg"),
    (1258, "saturated_fat_g"),
    (1292, "monounsaturated_fat_g"),
    (1293, "polyunsaturated_fat_g"),
]
NUTRIENT_COLUMNS: list[str] = [name for _, name in TRACKED_NUTRIENTS]

# Micronutrients whose min-max-scaled sum per calorie is the density score.
DENSITY_NUTRIENTS: list[str] = [
    "calcium_mg", "iron_mg", "vitamin_c_mg", "vitamin_d_ug",
    "vitamin_a_ug", "potassium_mg", "magnesium_mg", "zinc_mg",
]

EPS = 1e-6

SCORE_COLUMNS: list[str] = [
    "nutrient_density_score", "protein_per_calorie", "carb_to_fiber_ratio",
    "fat_quality_ratio", "macro_balance_score",
]
TAG_COLUMNS: list[str] = [
    "is_high_protein", "is_low_carb", "is_low_fat",
    "is_low_calorie", "is_high_fiber", "is_low_sodium",
]
# The 29 continuous features that are z-scored for models.
FEATURE_COLUMNS: list[str] = NUTRIENT_COLUMNS + SCORE_COLUMNS + ["serving_gram_weight"]

# Allowed food category ids per diet; omnivore and unknown diets allow everything.
DIET_CATEGORIES: dict[str, list[int]] = {
    "vegetarian": [1, 2, 3, 4, 8, 9, 11, 12, 14, 16, 18, 19, 20, 23],
    "vegan": [2, 4, 8, 9, 11, 12, 14, 16, 18, 19, 20, 23],
    "keto": [1, 4, 5, 7, 10, 12, 13, 15, 17],
    "paleo": [1, 4, 5, 9, 10, 11, 12, 13, 15, 17],
    "mediterranean": [1, 2, 4, 9, 11, 12, 14, 15, 16, 18, 20],
}
# Excluded food category ids per allergy; 'none' and unknown values exclude nothing.
ALLERGEN_CATEGORIES: dict[str, list[int]] = {
    "gluten": [8, 18, 20],
    "dairy": [1],
    "nut": [12],
    "shellfish": [15],
}
KNOWN_DIETS: list[str] = ["omnivore", "vegetarian", "vegan", "keto", "paleo", "mediterranean"]
KNOWN_ALLERGIES: list[str] = ["none", "gluten", "dairy", "nut", "shellfish"]
# Rule key meaning "no restriction" for diets and allergies.
UNRESTRICTED = "*"

# Profile defaults applied to null optional fields.
PROFILE_DEFAULTS: dict[str, object] = {
    "name": "User",
    "gender": "male",
    "activity_level": "moderate",
    "dietary_goal": "maintenance",
    "diet_type": "omnivore",
    "food_allergy": "none",
    "meals_per_day": 3,
    "snacks_per_day": 1,
}

# Activity multipliers on BMR; other values use the moderate factor.
ACTIVITY_FACTORS: dict[str, float] = {
    "sedentary": 1.2,
    "light": 1.375,
    "moderate": 1.55,
    "active": 1.725,
    "very_active": 1.9,
}
DEFAULT_ACTIVITY_FACTOR = 1.55

# Calorie multipliers per dietary goal; other values keep maintenance calories.
GOAL_FACTORS: dict[str, float] = {
    "weight_loss": 0.80,
    "muscle_gain": 1.10,
    "heart_health": 0.95,
    "diabetic_control": 0.90,
}
DEFAULT_GOAL_FACTOR = 1.00

# Protein grams per kg of body weight by goal, used for training labels.
GOAL_PROTEIN_RATES: dict[str, float] = {
    "weight_loss": 1.6,
    "muscle_gain": 2.0,
    "heart_health": 1.2,
    "diabetic_control": 1.4,
}
DEFAULT_PROTEIN_RATE = 1.2
# Protein grams per kg used by the serving formula.
SERVING_PROTEIN_RATE = 1.6

# Value lists of the planner's profile fields.
GENDERS: list[str] = ["male", "female", "non_binary"]
ACTIVITY_LEVELS: list[str] = ["sedentary", "light", "moderate", "active", "very_active"]
DIETARY_GOALS: list[str] = ["weight_loss", "muscle_gain", "maintenance", "heart_health", "diabetic_control"]
MEAL_TYPES: list[str] = ["breakfast", "lunch", "dinner", "snack"]

# Slot base shares of daily calories; snacks are named snack_1..snack_n.
MEAL_SLOTS: list[tuple[str, float]] = [("breakfast", 0.25), ("lunch", 0.35), ("dinner", 0.30)]
SNACK_SHARE = 0.05
FOODS_PER_MEAL = 3
FOODS_PER_SNACK = 2

# Candidate calorie band around a slot's calorie target.
BAND_LOW = 0.10
BAND_HIGH = 1.60
BREAKFAST_HIGH = 1.2
CANDIDATES_PER_SLOT = 150

DAY_NAMES: list[str] = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DEFAULT_PLAN_DAYS = 7

# Grocery price in USD per 100 g and unit label by food category id.
CATEGORY_PRICES: dict[int, tuple[float, str]] = {
    1: (0.35, "units"),
    2: (1.20, "jar"),
    3: (0.80, "g"),
    4: (0.40, "bottle"),
    5: (0.55, "g"),
    6: (0.30, "g"),
    7: (0.65, "g"),
    8: (0.45, "g"),
    9: (0.25, "pieces"),
    10: (0.60, "g"),
    11: (0.20, "pieces"),
    12: (0.90, "g"),
    13: (0.75, "g"),
    14: (0.15, "bottles"),
    15: (0.85, "g"),
    16: (0.22, "g"),
    17: (0.90, "g"),
    18: (0.35, "g"),
    19: (0.50, "g"),
    20: (0.20, "g"),
    21: (0.60, "g"),
    22: (0.55, "g"),
    23: (0.55, "g"),
    24: (0.40, "g"),
    25: (0.65, "g"),
    26: (0.50, "g"),
    27: (0.30, "g"),
    28: (0.45, "g"),
}
DEFAULT_PRICE = 0.40
DEFAULT_UNIT = "g"
PURCHASE_STEP_G = 50.0

# Feedback defaults for missing optional fields.
DEFAULT_RATING = 3.0
LIKE_THRESHOLD = 3.5
DEFAULT_PORTION_SATISFIED = 1
DEFAULT_MEAL_TYPE = "lunch"

N_CATEGORIES = 28
