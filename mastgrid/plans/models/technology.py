"""Infer a tower's technology from its identifiers and range, for records with no radio label.

Each generation uses its own cell ID range and populates its own optional codes. The model is a frequency
table of technologies per *signature* of these features, with sparse signatures smoothed towards coarser
ones. Cells are hashed into folds, and each fold is predicted from the counts in the other folds.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from mastgrid.functions.radio import TECHNOLOGIES, technology
from mastgrid.schemas import CELL_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table

log = logging.getLogger(__name__)

_OPTIONAL_CODES = ("rnc", "cid", "tac", "sid", "nid", "bid")

# Ordered from most to least predictive. Cardinalities are at most 65, 64 and 12, which bounds the model size.
_SIGNATURE_COLUMNS = ["id_bits", "codes_present", "range_digits"]
_PRIOR_WEIGHT = 2


class TechnologyInference(NamedTuple):
    """Per-record predictions, with the ``labelled`` record count and ``accuracy`` for each ``technology``."""

    towers: DataFrame
    accuracy: DataFrame


def infer_technologies(towers: DataFrame, folds: int = 5) -> TechnologyInference:
    """Return each record's labelled ``technology``, if any, with the ``predicted`` one and its ``confidence``."""
    features = towers.withColumns(_signature_features()).withColumns(
        {
            "fold": pmod(xxhash64(*CELL_COLS), lit(folds)),
            "technology": when(col("radio") != "", technology()),
        }
    )
    model_keys = [*_SIGNATURE_COLUMNS, "fold"]
    counts = features.groupBy(*model_keys).agg(
        *(count_if(col("technology") == name).alias(name) for name in TECHNOLOGIES)
    )
    top_prediction = greatest(
        *(
            struct(
                _technology_probability(name).alias("confidence"),
                lit(name).alias("predicted"),
            )
            for name in TECHNOLOGIES
        )
    )
    model = materialize(
        counts.withColumn("best", top_prediction).select(*counts.columns, "best.*")
    )

    label_counts = model.unpivot(
        "predicted", list(TECHNOLOGIES), "technology", "rows"
    ).where("rows > 0")
    accuracy = label_counts.groupBy("technology").agg(
        F.sum("rows").alias("labelled"),
        expr("sum(IF(predicted = technology, rows, 0)) / sum(rows) AS accuracy"),
    )
    predictions = features.join(broadcast(model), model_keys).select(
        *CELL_COLS, "technology", "predicted", "confidence"
    )
    return TechnologyInference(predictions, accuracy)


def missing_technology_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a technology for every tower record, whether or not it has a radio label."""
    result = infer_technologies(read_table(spark, data_dir, "towers"))
    for name, labelled_count, accuracy in sorted(
        result.accuracy.take(len(TECHNOLOGIES))
    ):
        log.info(
            "Accuracy on %d unseen %s listings: %.3f", labelled_count, name, accuracy
        )
    return result.towers


def _signature_features() -> dict[str, Column]:
    presence_bitmask = " + ".join(
        f"IF({code} IS NULL, 0, {1 << bit})" for bit, code in enumerate(_OPTIONAL_CODES)
    )
    return {
        "id_bits": expr("coalesce(length(bin(cellid)), 0)"),
        "codes_present": expr(presence_bitmask),
        "range_digits": expr("coalesce(length(string(range_m)), 0)"),
    }


def _technology_probability(name: str) -> Column:
    """Return the smoothed out-of-fold probability of a technology, given the row's signature."""
    labelled_count = expr(" + ".join(f"`{tech}`" for tech in TECHNOLOGIES))
    probability = lit(1 / len(TECHNOLOGIES))
    for prefix_length in range(1, len(_SIGNATURE_COLUMNS) + 1):
        signature_cols = _SIGNATURE_COLUMNS[:prefix_length]
        class_count, total_count = (
            _out_of_fold_sum(count, signature_cols)
            for count in (col(name), labelled_count)
        )
        probability = (class_count + probability * _PRIOR_WEIGHT) / (
            total_count + _PRIOR_WEIGHT
        )
    return probability


def _out_of_fold_sum(count: Column, signature_cols: list[str]) -> Column:
    return F.sum(count).over(Window.partitionBy(*signature_cols)) - F.sum(count).over(
        Window.partitionBy(*signature_cols, "fold")
    )
