"""Exploratory data analysis: data quality, distributions, confirmation rates and associations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from roadsignal.functions.reports import real_flag
from roadsignal.functions.sql import aliased_columns, total
from roadsignal.operators import association, categories, distributions, quality
from roadsignal.operators.cleaning import null_non_finite, preparation_filter
from roadsignal.operators.ordering import rank_categories
from roadsignal.operators.reshape import ROW_COUNT, in_domain_order
from roadsignal.operators.sampling import sample_exactly
from roadsignal.plans.inputs import load_prepared_reports, load_raw_reports
from roadsignal.runtime import materialize, resolve_output_folder
from roadsignal.schema import (
    CONFIRMED,
    DUPLICATE,
    EMERGENCY_LINE,
    INTAKE_FEATURES,
    KEY,
    LABEL,
    TIME_BANDS,
    WEEKDAYS,
)
from roadsignal.sources.tables import read_table, write_and_reload, write_and_reload_all

BOROUGH = "alcaldia_catalogo"
CHANNEL = "tipo_entrada"
CLOSING_TIME = "tiempo_cierre_min"
NUMERIC_COLUMNS = (*INTAKE_FEATURES.numeric, CLOSING_TIME)
KEY_CATEGORIES = ("codigo_cierre", "tipo_incidente_c4", CHANNEL, "franja", "dia_semana")
CALENDAR_DOMAINS = {"franja": tuple(TIME_BANDS), "dia_semana": WEEKDAYS}
BAND_SHARE_COLUMNS = dict(
    zip(TIME_BANDS, ("pct_madrugada", "pct_manana", "pct_tarde", "pct_noche"))
)
SCATTER_SAMPLE_SIZE = 8_000


def _channel_rates(prepared: DataFrame) -> DataFrame:
    rates = categories.rate_by(prepared, CHANNEL).selectExpr(
        "*", f"n >= {categories.MIN_SUPPORT} as enough_support"
    )
    return rank_categories(rates, ["n desc", CHANNEL]).selectExpr(
        "position", *rates.columns
    )


def _borough_rates(prepared: DataFrame) -> DataFrame:
    ranked = rank_categories(
        categories.rate_by(prepared, BOROUGH), ["pct_real desc", BOROUGH]
    )
    return ranked.select("position", BOROUGH, "n", "pct_real")


def _band_rates(prepared: DataFrame) -> DataFrame:
    rates = categories.rate_by(prepared, "franja", volume_decimals=1)
    ordered = in_domain_order(rates, "franja", list(TIME_BANDS))
    return ordered.select("position", "franja", "n", "pct_volume", "pct_real")


def _hour_histogram(prepared: DataFrame) -> DataFrame:
    bins = distributions.histogram(prepared, "hora", n_bins=24)
    return bins.withColumnsRenamed({"mean": "mean_hour", "median": "median_hour"})


def _channel_mix(prepared: DataFrame) -> DataFrame:
    shares = association.top_value_shares(
        prepared, BOROUGH, CHANNEL, k=5, leave_out=[EMERGENCY_LINE]
    )
    return shares.withColumnsRenamed(
        {"group_position": "borough_position", "value_position": "channel_position"}
    )


def _preaggregate_reports(prepared: DataFrame) -> DataFrame:
    """Count reports grouped by the low-cardinality columns and the null status of every other column."""
    dimensions = {CHANNEL, BOROUGH, "hora", LABEL, *CALENDAR_DOMAINS}
    group_keys = aliased_columns(
        **{
            name: name if name in dimensions else f"nvl2({name}, true, null)"
            for name in prepared.columns
        }
    )
    return materialize(
        prepared.groupBy(*group_keys).agg(*aliased_columns(**{ROW_COUNT: "count(1)"}))
    )


def write_exploration_tables(
    prepared: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables that depend only on prepared reports. All counts, rates and shares come from a single scan."""
    counts = _preaggregate_reports(prepared)
    analyses = {
        "spearman_matrix": lambda: association.rank_correlations(
            prepared, [*NUMERIC_COLUMNS, LABEL]
        ),
        "numeric_summary": lambda: distributions.summarize(prepared, NUMERIC_COLUMNS),
        "duplicate_report": lambda: quality.count_duplicates(
            prepared, KEY, {"prepared": "true"}
        ),
        "class_balance": lambda: categories.class_counts(counts),
        "missing_report": lambda: quality.missing_values(counts),
        "hour_histogram": lambda: _hour_histogram(counts),
        "ordered_distribution": lambda: categories.ordered_counts(
            counts, CALENDAR_DOMAINS
        ),
        "rate_by_channel": lambda: _channel_rates(counts),
        "rate_by_borough": lambda: _borough_rates(counts),
        "rate_by_time_band": lambda: _band_rates(counts),
        "borough_channel_independence": lambda: association.independence_test(
            counts, BOROUGH, CHANNEL
        ),
        "channel_mix": lambda: _channel_mix(counts),
        "channel_time_profile": lambda: categories.share_profile(
            counts, CHANNEL, "franja", BAND_SHARE_COLUMNS
        ),
    }
    tables = write_and_reload_all(prepared.sparkSession, analyses, output_dir)
    outliers = distributions.upper_outliers(
        prepared, CLOSING_TIME, tables["numeric_summary"]
    )
    return tables | {
        "closing_time_outliers": write_and_reload(
            outliers, f"{output_dir}/closing_time_outliers"
        )
    }


def explore(raw: DataFrame, prepared: DataFrame, output_dir: str) -> DataFrame:
    """Write all exploration tables and return the ``headlines`` summary metrics read back from them."""
    tables = write_exploration_tables(prepared, output_dir)
    tables["closure_code_mix"] = write_and_reload(
        categories.value_counts(raw, "codigo_cierre"), f"{output_dir}/closure_code_mix"
    )

    def get_metric(table: str, column: str, condition: str = "true") -> Column:
        return tables[table].where(condition).select(column).scalar()

    closing_label_filter = f"column_a = '{CLOSING_TIME}' and column_b = '{LABEL}'"
    summary = (
        tables["class_balance"]
        .agg(
            *aliased_columns(
                prepared_rows=total("n"), real_share=f"sum(share * {LABEL})"
            )
        )
        .select(
            tables["closure_code_mix"]
            .selectExpr(total("n"))
            .scalar()
            .alias("raw_rows"),
            "prepared_rows",
            "real_share",
            get_metric("duplicate_report", "repeated_rows").alias("repeated_rows"),
            zeroifnull(
                get_metric("missing_report", "n_missing", f"column_name = '{BOROUGH}'")
            ).alias("no_borough"),
            get_metric(
                "numeric_summary", "median", f"column_name = '{CLOSING_TIME}'"
            ).alias("closing_median"),
            get_metric("closing_time_outliers", "n_outliers").alias("closing_outliers"),
            get_metric("rate_by_channel", CHANNEL, "position = 1").alias("top_channel"),
            get_metric("borough_channel_independence", "cramers_v").alias("cramers_v"),
            get_metric("spearman_matrix", "rho", closing_label_filter).alias(
                "closing_rho"
            ),
        )
    )
    return write_and_reload(summary, f"{output_dir}/headlines")


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return the summary metrics."""
    return explore(
        load_raw_reports(spark, data_dir),
        load_prepared_reports(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each prepared column's type, role, non-null count, cardinality and range."""
    dictionary = quality.describe_columns(load_prepared_reports(spark, data_dir))
    return write_and_reload(
        dictionary, f"{resolve_output_folder(spark, output_dir)}/data_dictionary"
    )


def closure_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of closure codes in the raw reports, before any cleaning."""
    return categories.value_counts(load_raw_reports(spark, data_dir), "codigo_cierre")


def alternative_target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance of the standard target with one that counts duplicate closures as real."""
    targets = {
        "standard": f"if({preparation_filter()}, {real_flag('codigo_cierre')}, null)",
        "duplicates_real": real_flag("codigo_cierre", [CONFIRMED, DUPLICATE]),
    }
    return categories.target_balances(load_raw_reports(spark, data_dir), targets)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per class. The share of real reports is the overall confirmation rate."""
    return categories.class_counts(load_prepared_reports(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared columns that have missing values, ranked by descending null count."""
    return quality.missing_values(load_prepared_reports(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and folios in the raw reports, prepared reports and closure events."""
    report_duplicates = quality.count_duplicates(
        load_raw_reports(spark, data_dir),
        KEY,
        {"raw": "true", "prepared": preparation_filter()},
    )
    return report_duplicates.union(
        quality.count_duplicates(
            read_table(spark, data_dir, "closure_events"), KEY, {"closures": "true"}
        )
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column without shuffling its values."""
    return quality.estimate_cardinalities(
        null_non_finite(load_raw_reports(spark, data_dir))
    )


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twelve most frequent values and the cardinality of each key categorical column."""
    return categories.top_values(
        load_prepared_reports(spark, data_dir), KEY_CATEGORIES, k=12
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column, including exact quartiles, skewness and kurtosis."""
    return distributions.summarize(
        load_prepared_reports(spark, data_dir), NUMERIC_COLUMNS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper outlier fence of each numeric column in one pass."""
    return distributions.estimate_quartiles(
        load_prepared_reports(spark, data_dir), NUMERIC_COLUMNS
    )


def closing_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports whose closing time exceeds the upper IQR fence."""
    return distributions.upper_outliers(
        load_prepared_reports(spark, data_dir), CLOSING_TIME
    )


def closing_time_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for raw and clipped closing times."""
    return distributions.box_plots(load_prepared_reports(spark, data_dir), CLOSING_TIME)


def clip_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip extreme closing times to a limit slightly above the upper outlier fence."""
    closing_times = load_prepared_reports(spark, data_dir).select(KEY, CLOSING_TIME)
    return distributions.clip_tail(closing_times, CLOSING_TIME, "clipped_min")


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, mean and median of report hours."""
    return _hour_histogram(load_prepared_reports(spark, data_dir))


def ordered_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per time band and per weekday, in chronological order."""
    return categories.ordered_counts(
        load_prepared_reports(spark, data_dir), CALENDAR_DOMAINS
    )


def rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report volume and confirmation rate per intake channel, alongside the overall rate."""
    return _channel_rates(load_prepared_reports(spark, data_dir))


def rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by confirmation rate."""
    return _borough_rates(load_prepared_reports(spark, data_dir))


def rate_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report volume and confirmation rate per time band."""
    return _band_rates(load_prepared_reports(spark, data_dir))


def borough_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough-by-channel contingency table, with expected counts under independence."""
    return association.contingency_table(
        load_prepared_reports(spark, data_dir), BOROUGH, CHANNEL
    )


def borough_channel_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between borough and intake channel, and report the effect size."""
    return association.independence_test(
        load_prepared_reports(spark, data_dir), BOROUGH, CHANNEL
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the top five channels within each borough, excluding the emergency line."""
    return _channel_mix(load_prepared_reports(spark, data_dir))


def channel_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time band distribution of each channel that meets the minimum support."""
    return categories.share_profile(
        load_prepared_reports(spark, data_dir), CHANNEL, "franja", BAND_SHARE_COLUMNS
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations among the numeric columns and the target."""
    return association.rank_correlations(
        load_prepared_reports(spark, data_dir), [*NUMERIC_COLUMNS, LABEL]
    )


def feature_target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's association with the target, which also reveals target leakage."""
    columns = [*INTAKE_FEATURES.categorical, "clas_con_f_alarma"]
    return association.screen_against_label(
        load_prepared_reports(spark, data_dir), columns
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of reports that is small enough to plot on a map."""
    columns = [KEY, "latitud", "longitud", LABEL]
    return sample_exactly(
        load_prepared_reports(spark, data_dir).select(columns), SCATTER_SAMPLE_SIZE
    ).select(columns)
