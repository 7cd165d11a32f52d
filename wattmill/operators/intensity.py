"""Training intensity distributions per athlete and their correlation with energy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from wattmill.functions.arithmetic import (
    alias_columns,
    indicator,
    zero_if_null,
    sum_columns,
)
from wattmill.functions.dates import week_start
from wattmill.functions.zones import (
    BANDS,
    DEFAULT_ZONES,
    HEART_RATE_BANDS,
    POWER,
    POWER_BANDS,
    Zones,
    zone_indexes,
)
from wattmill.operators.energy import compute_rounded_weekly_energy
from wattmill.operators.totals import records, sum_by_week

PEAK_WEEKS = 3
MIN_CORRELATED_WEEKS = 3

BAND_SECONDS = [f"{band}_seconds" for band in BANDS]
BAND_SHARES = [f"{band}_share" for band in BANDS]


def band_indicators(bands: Zones) -> dict[str, Column]:
    """Return an indicator column per band: 1 if the sample falls in it, else 0."""
    index = bands.index()
    return {name: indicator(index == band) for band, name in enumerate(BAND_SECONDS)}


def band_shares() -> dict[str, Column]:
    """Return each band's share of the total seconds across all three bands."""
    total_seconds = sum_columns(BAND_SECONDS)
    return {
        share: col(name) / total_seconds
        for share, name in zip(BAND_SHARES, BAND_SECONDS)
    }


def compute_weekly_bands(
    samples: DataFrame, activities: DataFrame, bands: Zones = POWER_BANDS
) -> DataFrame:
    """Compute each athlete's weekly seconds and shares in the low, mid and high bands."""
    readings = samples.filter(col(bands.channel).isNotNull())
    weekly = sum_by_week(readings, activities, band_indicators(bands), ["athlete_id"])
    return weekly.withColumns(band_shares())


def classify_training_patterns(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Classify each athlete's weeks by the distribution of time across the heart-rate bands."""
    weekly = compute_weekly_bands(
        samples.filter(col("heartrate") > 0), activities, HEART_RATE_BANDS
    )
    low, mid, high = map(col, BAND_SECONDS)
    pattern = (
        when((low > high) & (high > mid), "polarized")
        .when((low > mid) & (mid >= high), "pyramidal")
        .when((mid >= low) & (mid >= high), "threshold")
        .otherwise("high_intensity")
    )
    return weekly.drop("mid_share", "high_share").withColumn("pattern", pattern)


def compute_peak_week_distributions(
    samples: DataFrame, activities: DataFrame, top_n: int = PEAK_WEEKS
) -> DataFrame:
    """Compute power distributions for each athlete's top weeks by energy; earlier weeks win ties."""
    by_energy = Window.partitionBy("athlete_id").orderBy(desc("energy"), "week_start")
    peaks = compute_rounded_weekly_energy(activities).withColumn(
        "place", row_number().over(by_energy)
    )
    peaks = peaks.filter(col("place") <= top_n)
    bands = compute_weekly_bands(samples, activities)
    return peaks.join(bands, ["athlete_id", "week_start"], "left").select(
        "athlete_id",
        "place",
        "week_start",
        "energy",
        zero_if_null(sum_columns(BAND_SECONDS)).alias("power_seconds"),
        *BAND_SHARES,
    )


def compute_zone_energy_correlations(
    samples: DataFrame, activities: DataFrame
) -> DataFrame:
    """Correlate each power zone's weekly share of time with weekly energy, per athlete."""
    index = POWER.index()
    indicators = {
        f"zone_{zone}": indicator(index == zone) for zone in range(len(POWER.labels))
    }
    power_samples = samples.filter(col("watts").isNotNull())
    weekly = sum_by_week(power_samples, activities, indicators, ["athlete_id"])
    weekly = weekly.join(
        compute_rounded_weekly_energy(activities), ["athlete_id", "week_start"]
    )
    total_seconds = sum_columns(indicators)
    shares = posexplode(array(*(col(name) / total_seconds for name in indicators)))

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    is_defined = (
        (count("*") >= MIN_CORRELATED_WEEKS)
        & has_variance("share")
        & has_variance("energy")
    )
    stddev_product = stddev_pop("share") * stddev_pop("energy")
    pearson = try_divide(covar_pop("share", "energy"), stddev_product)
    return (
        weekly.select("athlete_id", "energy", shares.alias("zone_idx", "share"))
        .groupBy("athlete_id", "zone_idx")
        .agg(
            count("*").alias("week_count"),
            avg("share").alias("mean_share"),
            when(is_defined, pearson).alias("correlation"),
        )
    )


def summarize_workout_zones(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return every workout's seconds per zone, as one array for power and one for heart rate."""
    indexed = samples.select("activity_id", *alias_columns(zone_indexes(DEFAULT_ZONES)))

    def build_histogram(zone_set: Zones) -> Column:
        zones = range(len(zone_set.labels))
        return array(*(count_if(col(zone_set.series) == zone) for zone in zones))

    def default_to_zeros(zone_set: Zones) -> Column:
        return coalesce(
            zone_set.series, array_repeat(lit(0).cast("long"), len(zone_set.labels))
        )

    histograms = indexed.groupBy("activity_id").agg(
        count("*").alias("sample_count"),
        *(
            build_histogram(zone_set).alias(zone_set.series)
            for zone_set in DEFAULT_ZONES
        ),
    )
    week = week_start("start_date").alias("week_start")
    workouts = records(activities, "athlete_id", "sport_type", week)
    return workouts.join(histograms, "activity_id", "left").select(
        *workouts.columns,
        zero_if_null("sample_count").alias("sample_count"),
        *(
            default_to_zeros(zone_set).alias(f"{zone_set.series}_seconds")
            for zone_set in DEFAULT_ZONES
        ),
    )
