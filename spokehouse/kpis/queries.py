"""Named queries that compute the KPIs directly from a data directory. Each KPI also registers a view of the same name.

After a single load the fact table contains exactly the validated rentals, so these queries use those instead.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import BIKES, RENTALS
from spokehouse.kpis import dashboard, headline, revenue
from spokehouse.settings import FIRST_DAY, LAST_DAY, YEAR_END
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import ValidatedDataset


def kpi_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of validated rentals that are ultra-short or unrealistically fast."""
    rentals = ValidatedDataset(spark, data_dir).layer().rentals
    return headline.register_view(headline.anomaly_score(rentals), "kpi_anomaly_score")


def kpi_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental count and average price per channel over all validated rentals."""
    rentals = ValidatedDataset(spark, data_dir).layer().rentals
    return headline.register_view(headline.average_revenue(rentals), "kpi_avg_revenue")


def kpi_rider_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of riders with a rental in the last 30 days as a percentage of valid riders."""
    layer = ValidatedDataset(spark, data_dir).layer()
    return headline.register_view(
        headline.rider_engagement(layer.rentals, layer.users, YEAR_END),
        "kpi_rider_engagement",
    )


def kpi_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of valid bikes that are healthy."""
    bikes = ValidatedDataset(spark, data_dir).bikes()
    return headline.register_view(
        headline.fleet_health(bikes, YEAR_END), "kpi_fleet_health"
    )


def kpi_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental count, average price and revenue per channel over valid rentals."""
    rentals = ValidatedDataset(spark, data_dir).layer().rentals
    return headline.register_view(
        headline.revenue_by_channel(rentals), "kpi_revenue_by_channel"
    )


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly anomaly score."""
    return dashboard.monthly_anomaly_score(
        ValidatedDataset(spark, data_dir).layer().rentals
    )


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's percentage of the validated rentals."""
    return dashboard.channel_shares(ValidatedDataset(spark, data_dir).layer().rentals)


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider engagement for every day of the year."""
    layer = ValidatedDataset(spark, data_dir).layer()
    return dashboard.daily_engagement(layer.rentals, layer.users, FIRST_DAY, LAST_DAY)


def fleet_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet health and per-fault counts at the end of each month."""
    return dashboard.monthly_fleet_health(
        ValidatedDataset(spark, data_dir).raw(BIKES), FIRST_DAY, LAST_DAY
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and anomaly totals by month, channel, city zone and bike type."""
    cube = dashboard.build_revenue_cube(ValidatedDataset(spark, data_dir).layer())
    return Warehouse.temporary(spark).store(dashboard.CUBE_TABLE, cube)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider count, trip count and revenue per rider segment (corporate, student, private) and price plan."""
    dataset = ValidatedDataset(spark, data_dir)
    return revenue.revenue_by_segment(dataset.trips(), dataset.users())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving and corrected rentals restated each month's revenue in later months."""
    return revenue.compute_restatements(ValidatedDataset(spark, data_dir).raw(RENTALS))
