"""The 80/20 train/validation split shared by all models.

Assignment depends only on a hash of the policy id. It is deterministic across tables, runs and
partitionings, so held-out policies cannot leak into another model's training data.
"""

SEED = 42
N_FOLDS = 5

_DIGEST = f"md5(concat('{SEED}:', policy_id))"
# 0xcccccccc is four fifths of the 32-bit range.
IS_VALIDATION = f"{_DIGEST} >= 'cccccccc'"

_NULLABLE_COLUMNS = (
    "policy_id",
    "veh_power",
    "veh_age",
    "driv_age",
    "veh_brand",
    "veh_gas",
    "area",
    "region",
)
IS_RATED = " AND ".join(f"{name} IS NOT NULL" for name in _NULLABLE_COLUMNS)

SPLIT = f"IF({IS_VALIDATION}, 'validation', 'train')"
FOLD = f"bigint(conv(left({_DIGEST}, 8), 16, 10)) % {N_FOLDS}"
