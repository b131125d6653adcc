"""Training data, cached on the executors during model fitting."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.errors import NoDataError
from ratewright.functions.features import CATEGORICAL, FEATURES
from ratewright.functions.split import FOLD, N_FOLDS
from ratewright.models.families import Family
from ratewright.models.trees import Codes, recode
from ratewright.operators.blocks import Block, Blocks, add_up
from ratewright.operators.sizing import limit_partitions, spread

# Fold ID reserved for validation rows. Training rows use their cross-validation fold.
HOLDOUT_FOLD = N_FOLDS


@dataclass(frozen=True)
class TrainingSet:
    """Blocks of encoded features, ``outcome``, ``exposure`` and ``fold``, with their metadata.

    ``codes`` maps the training levels to ordinal codes in code point order. ``totals`` holds the row
    count and the sums of outcome, exposure and their ratio, for "train" and for "validation".
    """

    blocks: Blocks
    family: Family
    codes: Codes
    totals: dict[str, dict[str, float]]


@contextmanager
def training_set(
    rows: DataFrame,
    family: Family,
    outcome: str,
    exposure: str = "1",
    stored: bool = False,
) -> Iterator[TrainingSet]:
    """Read rated policies once and cache them for model fitting inside the ``with`` block.

    Set ``stored`` to skip rebalancing for rows read directly from files, which Spark already splits evenly.
    """
    input_df = (rows if stored else spread(rows, "policy_id")).selectExpr(
        *FEATURES,
        f"double({outcome}) AS outcome",
        f"double({exposure}) AS exposure",
        f"tinyint(IF(split = 'validation', {HOLDOUT_FOLD}, {FOLD})) AS fold",
    )
    with Blocks.pack(limit_partitions(input_df), _to_block) as blocks:
        summary = blocks.total(_summarise, _merge_summaries)
        if not summary or not summary["totals"]["train"]["n_rows"]:
            raise NoDataError("There are no training rows to fit a model on.")
        levels = summary["levels"]
        totals = summary["totals"]
        codes = {
            name: {level: code for code, level in enumerate(sorted(levels[name]))}
            for name in CATEGORICAL
        }

        def encode_categoricals(block: Block) -> Block:
            return block | {
                name: recode(*block[name], codes[name]) for name in CATEGORICAL
            }

        yield TrainingSet(blocks.map(encode_categoricals), family, codes, totals)


def _to_block(batch: pa.RecordBatch) -> Block:
    block = {
        name: _downcast(batch[name].to_numpy())
        for name in batch.column_names
        if name not in CATEGORICAL
    }
    for name in CATEGORICAL:
        column = batch[name].dictionary_encode()
        block[name] = (
            _downcast(column.indices.to_numpy()),
            column.dictionary.to_pylist(),
        )
    return block


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast integers to uint8 if they fit. Most features do, which halves the blocks' memory usage."""
    fits_uint8 = values.dtype.kind == "i" and values.min() >= 0 and values.max() <= 255
    return values.astype(np.uint8) if fits_uint8 else values


def _summarise(block: Block) -> dict:
    train_mask = block["fold"] != HOLDOUT_FOLD
    levels = {}
    for name in CATEGORICAL:
        indices, categories = block[name]
        levels[name] = {categories[index] for index in np.unique(indices[train_mask])}
    measures = {
        "outcome": block["outcome"],
        "exposure": block["exposure"],
        "rate": block["outcome"] / block["exposure"],
    }
    totals = {
        split: {"n_rows": int(mask.sum())}
        | {name: float(values[mask].sum()) for name, values in measures.items()}
        for split, mask in (("train", train_mask), ("validation", ~train_mask))
    }
    return {"levels": levels, "totals": totals}


def _merge_summaries(left: dict, right: dict) -> dict:
    levels = {
        name: left_levels | right["levels"][name]
        for name, left_levels in left["levels"].items()
    }
    return {"levels": levels, "totals": add_up(left["totals"], right["totals"])}
