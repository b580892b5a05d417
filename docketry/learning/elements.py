"""Predict layout element types so that untyped elements are not dropped during splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import words
from docketry.learning.classifier import binned_token, classify, categorical_token


def learn_element_types(elements: DataFrame, held_out: Column) -> DataFrame:
    """Predict a type for every distinct element from its content, bounding box and parser confidence."""
    left, top, right, bottom = (
        F.get("coord", index).cast("double") for index in range(4)
    )
    content = F.col("element_content")
    tokens = F.concat(
        F.array_distinct(words(content)),
        F.array(
            categorical_token(
                "opening sign", F.regexp_extract(content, r"^\p{Punct}", 0)
            ),
            binned_token("left", left, 10),
            binned_token("top", top, 100),
            binned_token("width", right - left, 50),
            binned_token("height", bottom - top, 20),
            binned_token("confidence", F.col("confidence"), 0.2),
        ),
    )
    features = elements.distinct().select(
        "path",
        "element_id",
        "element_type",
        held_out.alias("held_out"),
        tokens.alias("tokens"),
    )
    return classify(features, "element_type", ~F.col("held_out"), "predicted_type")
