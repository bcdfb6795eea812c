import math

import pytest
from pyspark.ml import Pipeline

from roadsignal.ml import features
from roadsignal.ml.features import (
    FillMissing,
    IndexCategories,
    SelectFeatures,
    Standardize,
    feature_array,
    slot_width,
)
from roadsignal.sources.tables import SchemaError
from tests.samples import table


def test_imputation_uses_training_data_only(spark):
    schema = "x double, text string, no_x double, no_text string"
    train_rows = [
        (x, text, None, None)
        for x, text in [
            (1, "b"),
            (2, "a's \\ ${x}"),
            (4, "c"),
            (10, None),
            (None, None),
        ]
    ]
    model = FillMissing(numeric=["x", "no_x"], categorical=["text", "no_text"]).fit(
        table(spark, train_rows, schema)
    )
    imputed_df = model.transform(
        table(spark, [(None,) * 4, (99, "", 1, "new")], schema)
    )
    assert imputed_df.collect() == [(3, "a's \\ ${x}", None, None), (99, "", 1, "new")]


def test_scaling_uses_population_stddev_and_only_centres_constant_columns(spark):
    schema = "x double, constant double, blank double"
    train_df = table(spark, [(x, 0.1, None) for x in (1, 2, 4, 10, math.nan)], schema)
    scaled_df = (
        Standardize(columns=train_df.columns)
        .fit(train_df)
        .transform(table(spark, [(10, 2.1, 5)], schema))
    )
    assert tuple(scaled_df.first()) == pytest.approx((5.75 / 3.491060, 2, None))


@pytest.mark.parametrize("max_scanned", [100, 1], ids=["scanned", "joined"])
def test_one_hot_encoding_ignores_unseen_values_and_optionally_encodes_null(
    spark, monkeypatch, max_scanned
):
    monkeypatch.setattr(features, "MAX_SCANNED_CATEGORIES", max_scanned)
    schema = "no int, text string, blank string"
    train_df = table(spark, [(0, "é", None), (0, "b", None), (0, None, None)], schema)
    test_df = table(
        spark, [(i, text, "x") for i, text in enumerate(["b", "é", "B", None])], schema
    )

    def encode_features(**params):
        encoded_df = (
            IndexCategories(columns=["text", "blank"], **params)
            .fit(train_df)
            .transform(test_df)
            .orderBy("no")
        )
        assert slot_width(encoded_df, "no") is None
        return [
            row[0]
            for row in encoded_df.select(
                feature_array(encoded_df, ["no", "text", "blank"])
            ).collect()
        ]

    assert encode_features() == [[0, 1, 0], [1, 0, 1], [2, 0, 0], [3, 0, 0]]
    assert encode_features(null_is_category=True) == [
        [0, 1, 0, 0, 0],
        [1, 0, 1, 0, 0],
        [2, 0, 0, 0, 0],
        [3, 0, 0, 1, 0],
    ]


def test_rejects_high_cardinality_categorical_columns(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_CATEGORIES", 10)
    with pytest.raises(ValueError, match="too many"):
        IndexCategories(columns=["id"]).fit(spark.range(11))


def test_rejects_missing_features_and_unknown_params(spark):
    model = Pipeline(
        stages=[SelectFeatures(numeric=["id", "hora"], categorical=[])]
    ).fit(spark.range(1))
    with pytest.raises(SchemaError, match="hora"):
        model.transform(spark.range(1))
    with pytest.raises(TypeError, match="colums"):
        Standardize(colums=["id"])
