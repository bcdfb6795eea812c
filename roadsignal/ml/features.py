"""Preprocessing stages that are fitted on training data only and then applied row by row.

Imputation and scaling are implemented here because MLlib's imputer does not support strings and
approximates the median, and its scaler uses the sample standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roadsignal.functions.sql import (
    column_map,
    double,
    finite,
    literal_list,
    literal,
    aliased_columns,
    quoted,
)
from roadsignal.ml.stage import Stage, param
from roadsignal.operators.categories import modes
from roadsignal.operators.quantiles import exact_quantiles
from roadsignal.operators.reshape import count_by, unpivot
from roadsignal.runtime import run_concurrently, materialize_with_metrics
from roadsignal.sources.tables import SchemaError, create_local_dataframe

# Categories are serialized with the model, so their count is capped. Low-cardinality columns use a
# per-row array scan, while high-cardinality columns join against a lookup table.
MAX_CATEGORIES = 200_000
MAX_SCANNED_CATEGORIES = 100
WIDTH = "width"


class SelectFeatures(Stage, Transformer):
    """Check that the feature columns exist and cast them; non-finite numbers become null."""

    numeric = param("numeric", "columns to cast to double")
    categorical = param("categorical", "columns to cast to text")

    def _transform(self, df: DataFrame) -> DataFrame:
        casts = {name: finite(name) for name in self.setting("numeric")}
        casts |= {
            name: f"string({quoted(name)})" for name in self.setting("categorical")
        }
        input_columns = {name.lower() for name in df.columns}
        if missing := [name for name in casts if name.lower() not in input_columns]:
            raise SchemaError(f"missing feature columns: {missing}")
        return df.withColumns(column_map(**casts))


class FillMissing(Stage, Estimator):
    """Fit an imputer using the exact median of numeric columns and the mode of categorical columns."""

    numeric = param("numeric", "columns filled with their median")
    categorical = param("categorical", "columns filled with their mode")
    defaults = {"numeric": (), "categorical": ()}

    def _fit(self, df: DataFrame) -> FillMissingModel:
        numeric = self.setting("numeric")
        categorical = self.setting("categorical")
        medians, mode_values = run_concurrently(
            df.sparkSession,
            [
                lambda: exact_quantiles(df, numeric, [0.5]),
                lambda: modes(df, categorical).first().asDict() if categorical else {},
            ],
        )
        return FillMissingModel(
            fills={name: median.value for name, (median,) in medians.items()}
            | mode_values
        )


class FillMissingModel(Stage, Model):
    fills = param("fills", "the value that replaces null, per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({quoted(name)}, {literal(value)})"
            for name, value in self.setting("fills").items()
        }
        return df.withColumns(column_map(**fill_exprs))


class Standardize(Stage, Estimator):
    """Compute each column's mean and population standard deviation. Constant columns are centred but not scaled."""

    columns = param("columns", "columns to scale")

    def _fit(self, df: DataFrame) -> StandardizeModel:
        def build_stats_expr(value: str) -> str:
            return f"if(min({value}) < max({value}), array(avg({value}), stddev_pop({value})), array(min({value}), 1))"

        agg_exprs = aliased_columns(
            **{name: build_stats_expr(finite(name)) for name in self.setting("columns")}
        )
        return StandardizeModel(
            scales=df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
        )


class StandardizeModel(Stage, Model):
    scales = param("scales", "mean and deviation per column")

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self.setting("scales").items()
        scaled_exprs = {
            name: f"({finite(name)} - {double(mean)}) / {double(std)}"
            for name, (mean, std) in stats
        }
        return df.withColumns(column_map(**scaled_exprs))


def count_categories(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Return the value counts of each column, including nulls."""
    counts = {name: {} for name in columns}
    unpivoted_df = unpivot(df, columns, "string") if columns else None
    count_rows = (
        count_by(unpivoted_df, "column_name", "value").take(MAX_CATEGORIES + 1)
        if columns
        else []
    )
    if len(count_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{list(columns)} hold over {MAX_CATEGORIES} values, too many for one indicator each"
        )
    for name, value, n in count_rows:
        counts[name][value] = n
    return counts


class IndexCategories(Stage, Estimator):
    """Build a category index for each column, sorted by code point."""

    columns = param("columns", "text columns to index")
    null_is_category = param(
        "null_is_category",
        "whether a null seen in training is a last category of its own",
    )
    defaults = {"null_is_category": False}

    def _fit(self, df: DataFrame) -> IndexCategoriesModel:
        return self.from_counts(count_categories(df, self.setting("columns")))

    def from_counts(
        self, counts: Mapping[str, Mapping[str | None, int]]
    ) -> IndexCategoriesModel:
        """Build a model from the output of ``count_categories``."""
        include_null = self.setting("null_is_category")
        categories = {
            name: sorted(value_counts.keys() - {None})
            + [None] * (include_null and None in value_counts)
            for name, value_counts in counts.items()
        }
        return IndexCategoriesModel(categories=categories)


class IndexCategoriesModel(Stage, Model):
    """Replace each value with its category index, or null if it was not seen in training.

    The index is the value's position in a one-hot vector. The vector size is stored in the column metadata.
    """

    categories = param("categories", "the categories of each column; a null comes last")

    def _transform(self, df: DataFrame) -> DataFrame:
        indexed_cols, lookup_cols = {}, []
        for name, values in self.setting("categories").items():
            labels = [value for value in values if value is not None]
            if len(labels) <= MAX_SCANNED_CATEGORIES:
                lookup_expr = f"nullif(array_position(array({literal_list(labels)}), {quoted(name)}), 0) - 1"
            else:
                lookup_expr = f"_slot_{len(lookup_cols)}"
                schema = StructType().add(lookup_expr, "long").add(name, "string")
                lookup = materialize_with_metrics(
                    create_local_dataframe(df.sparkSession, enumerate(labels), schema)
                )
                df = df.join(lookup.join_side(), name, "left")
                lookup_cols.append(lookup_expr)
            index_expr = f"int(if({quoted(name)} is null, {len(labels) if None in values else 'null'}, {lookup_expr}))"
            indexed_cols[quoted(name)] = expr(index_expr).alias(
                name, metadata={WIDTH: len(values)}
            )
        return (
            df.select(
                expr(f"* except ({', '.join([*indexed_cols, *lookup_cols])})"),
                *indexed_cols.values(),
            )
            if indexed_cols
            else df
        )


def slot_width(df: DataFrame, name: str) -> int | None:
    """Return the one-hot vector size of an indexed column, or ``None`` for a numeric column."""
    return df.schema[name].metadata.get(WIDTH)


def feature_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate the columns into an array of doubles, one-hot encoding the indexed columns."""

    def build_array_expr(name: str) -> str:
        value, width = quoted(name), slot_width(df, name)
        if width is None:
            return f"array(double({value}))"
        # Every one-hot vector, as well as the all-zero vector, is a slice of a constant array with a single 1.
        template = (
            f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
        )
        return f"slice({template}, coalesce({width + 1} - {value}, 1), {width})"

    return expr(f"concat({', '.join(map(build_array_expr, columns))})")


class AssembleVector(Stage, Transformer):
    """Build the ``features`` vector for MLlib classifiers, filling any remaining numeric nulls with 0."""

    columns = param("columns", "numeric and indexed columns, in vector order")

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = self.setting("columns")
        filled_df = df.fillna(
            0.0, [name for name in columns if slot_width(df, name) is None]
        )
        return filled_df.withColumn(
            "features", array_to_vector(feature_array(df, columns))
        )
