"""Jobs that compute summary tables and plot data for exploratory data analysis (EDA)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywatch.operators import categories, distributions, sketches
from tallywatch.operators.features import filter_labelled
from tallywatch.operators.frames import fill_missing_combinations, tagged_union
from tallywatch.operators.staging import run_concurrently, stage
from tallywatch.operators.tallies import VALUE_COLUMNS, tally, tally_by_dtype
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace

# Maps each key column of the combined report to its possible source columns in the sections.
_REPORT_KEYS = {
    "feature": ("feature", "row_feature"),
    "category": ("category", "row_category", "value_text"),
    "by_feature": ("by_feature", "column_feature"),
    "by_category": ("by_category", "column_category"),
    "position": ("place", "bin_no", "point_no"),
}


def describe_numeric(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact moments, range and quartiles of each numerical training feature.

    Returns one row per feature. Nulls are excluded, but sentinel values such as -1 are included.
    """
    features = settings.roles.numerical
    counts = stage(tally(_read_train_contacts(spark, data_dir, settings), features))
    return fill_missing_combinations(
        distributions.describe(counts), ["n_values"], feature=features
    )


def box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics for each numerical feature by class.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    counts = _tally_numeric_by_class(
        _read_train_contacts(spark, data_dir, settings), settings
    )
    return distributions.box_stats(counts, [settings.roles.target])


def box_stats_top_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics for age by class, for each of the most frequent jobs.

    Jobs are ranked over the full table, including rows with no age or label.
    """
    return _faceted_box_stats(
        _read_train_contacts(spark, data_dir, settings), settings
    ).drop("feature")


def histogram_by_target(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a histogram of each numerical feature by class, using shared bins.

    Returns one row per feature, class and bin, including empty bins, so the classes can be overlaid.
    """
    counts = _tally_numeric_by_class(
        _read_train_contacts(spark, data_dir, settings), settings
    )
    n_bins = settings.exploration.histogram_bins
    return distributions.histograms(counts, settings.roles.target, n_bins)


def density_by_target(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each numerical feature's density curve by class.

    Returns evenly spaced points per feature and class. No curve is produced when all values are
    equal.
    """
    counts = _tally_numeric_by_class(
        _read_train_contacts(spark, data_dir, settings), settings
    )
    n_points = settings.exploration.density_points
    return distributions.densities(counts, settings.roles.target, n_points)


def top_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each text feature's most frequent categories, as percentages of the training table.

    Nulls are not listed but count towards the total. Spellings are not normalised, so that
    inconsistent values stay visible.
    """
    counts = tally(
        _read_train_contacts(spark, data_dir, settings), texts=settings.roles.text
    )
    return categories.top_categories(counts, settings.exploration.top_categories)


def top_category_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the training rows to the most frequent jobs, dropping the long tail."""
    options = settings.exploration
    df = _read_train_contacts(spark, data_dir, settings)
    return categories.keep_most_frequent(df, options.facet, options.top_categories)


def crosstab_percent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate the configured pairs of features as row percentages.

    Returns one row per cell, including empty cells. Rows with a null in either feature are excluded.
    """
    return categories.crosstabs(
        _read_train_contacts(spark, data_dir, settings), settings.exploration.crosstabs
    )


def value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute value counts for the feed's features and target, ranked by value.

    Returns one row per column and non-null value. Numbers sort numerically and text by code point.
    """
    feed = Workspace(spark, data_dir, settings).read("current_contacts")
    counts = stage(tally_by_dtype(feed, settings.roles.record))
    return categories.value_shares(counts).withColumnRenamed("feature", "column_name")


def quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate all percentiles of the feed's numerical features in one pass.

    Returns percentiles 1 to 99 per feature. Each is an observed value within 0.1% of the exact rank.
    """
    feed = Workspace(spark, data_dir, settings).read("current_contacts")
    return sketches.approximate_percentiles(feed, settings.roles.numerical)


def distinct_counts_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct counts for the feed's columns, per arrival date and overall.

    Returns one row per column and ``span``, which is a date or ``all``. The estimates have a standard
    error of 0.8%; non-null counts are exact.
    """
    feed = Workspace(spark, data_dir, settings).read("current_contacts")
    columns = [name for name, dtype in feed.dtypes if not dtype.startswith("timestamp")]
    received_date = col("received_at").cast("date").cast("string")
    counts = sketches.estimate_distinct_counts(
        feed, columns, span=received_date, overall="all"
    )
    return counts.withColumnRenamed("feature", "column_name")


def eda_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate the full EDA report for the training table.

    Each section is written to ``reports/eda/<section>``. Returns all sections in long format, with
    one ``measure`` and ``value`` per row. Single-feature sections reuse the same value counts.
    """
    workspace = Workspace(spark, data_dir, settings)
    sections = _report_sections(workspace.read("train_contacts"), settings)

    def write_section(name: str) -> DataFrame:
        return _to_long_format(
            workspace.report(f"eda/{name}", sections[name]()), settings.roles.target
        )

    return tagged_union("section", run_concurrently(spark, write_section, sections))


def _read_train_contacts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Workspace(spark, data_dir, settings).read("train_contacts")


def _tally_numeric_by_class(df: DataFrame, settings: Settings) -> DataFrame:
    roles = settings.roles
    return stage(
        tally(filter_labelled(df, roles.target), roles.numerical, by=[roles.target])
    )


def _faceted_box_stats(df: DataFrame, settings: Settings) -> DataFrame:
    options = settings.exploration
    target = settings.roles.target
    filtered = categories.keep_most_frequent(df, options.facet, options.facet_count)
    group_keys = [options.facet, target]
    counts = stage(
        tally(filter_labelled(filtered, target), [options.facet_feature], by=group_keys)
    )
    return distributions.box_stats(counts, group_keys)


def _report_sections(
    df: DataFrame, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    roles = settings.roles
    options = settings.exploration
    target = settings.roles.target
    counts_by_class = stage(
        tally(df, roles.numerical, [*roles.text, target], by=[target])
    )
    overall_counts = stage(
        counts_by_class.groupBy("feature", *VALUE_COLUMNS).agg(F.sum("n").alias("n"))
    )
    text_counts = overall_counts.filter(col("feature").isin(list(roles.text)))

    def build_faceted_box_stats() -> DataFrame:
        stats = _faceted_box_stats(df, settings).withColumnRenamed(
            options.facet, "by_category"
        )
        return stats.withColumn("by_feature", lit(options.facet))

    return {
        "faceted_boxes": build_faceted_box_stats,
        "boxes": lambda: distributions.box_stats(
            filter_labelled(counts_by_class, target), [target]
        ),
        "densities": lambda: distributions.densities(
            counts_by_class, target, options.density_points
        ),
        "crosstabs": lambda: categories.crosstabs(df, options.crosstabs),
        "histograms": lambda: distributions.histograms(
            counts_by_class, target, options.histogram_bins
        ),
        "summaries": lambda: distributions.describe(overall_counts),
        "top_categories": lambda: categories.top_categories(
            text_counts, options.top_categories
        ),
        "target_shares": lambda: categories.value_shares(
            overall_counts.filter(col("feature") == target)
        ),
    }


def _to_long_format(section: DataFrame, target: str) -> DataFrame:
    """Unpivot a section into the report's long format."""
    keys, measures = [], list(section.columns)
    for name, sources in {**_REPORT_KEYS, target: (target,)}.items():
        source = next((column for column in sources if column in measures), None)
        data_type = "int" if name in ("position", target) else "string"
        keys.append((col(source) if source else lit(None)).cast(data_type).alias(name))
        measures = [column for column in measures if column != source]
    values = [col(name).cast("double").alias(name) for name in measures]
    return section.unpivot(keys, values, "measure", "value")
