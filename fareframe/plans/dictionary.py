"""What the columns of the stored marts mean, kept with the tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.plans.model import DIM_TABLE, FACT_TABLE, TripModel, TripSource
from fareframe.sources.storage import publish_table, work_root

_ZONE = {
    "borough": "Borough of the {0}; Unknown if the lookup has a placeholder",
    "zone_name": "Name of the {0}; several zones can share one",
    "service_zone": "Kind of service area of the {0}, such as Airports or Yellow Zone",
    "is_known_zone": "Whether the {0} is a real area rather than 'unknown' or 'outside the city'",
}
_ABSENT = "; NULL if the zone lookup lacks its id"
_DOLLARS = " in dollars; NULL if the vendor did not report it"

FACT_DESCRIPTIONS = {
    "trip_id": "Key of the trip: a hash of vendor, times, zones, distance and total as delivered; rows sent twice share it",
    "vendor_id": "Code of the company whose meter recorded the trip",
    "rate_code_id": "Code of the tariff at the end of the trip; NULL if the vendor left out the optional fields",
    "payment_type_id": "Code of how the passenger paid; 0 if the vendor left out the optional fields",
    "pickup_location_id": "Id of the zone where the meter was switched on",
    "dropoff_location_id": "Id of the zone where the meter was switched off",
    "pickup_datetime": "When the meter was switched on, in local wall-clock time",
    "dropoff_datetime": "When the meter was switched off, in local wall-clock time; always after the pickup",
    "passenger_count": "Passengers as entered by the driver; NULL if the vendor left out the optional fields",
    "trip_distance_miles": "Distance by the meter in miles; always above zero",
    "is_store_and_forward": "Whether the record waited in the vehicle for a connection; NULL if not reported as Y or N",
    "fare_amount": "Fare by time and distance" + _DOLLARS,
    "extra_amount": "Rush-hour and overnight extras" + _DOLLARS,
    "mta_tax_amount": "Transit tax" + _DOLLARS,
    "tip_amount": "Tip paid by card" + _DOLLARS + ". Cash tips are not recorded",
    "tolls_amount": "Tolls paid on the way" + _DOLLARS,
    "improvement_surcharge_amount": "Surcharge for improving the service" + _DOLLARS,
    "congestion_surcharge_amount": "Congestion surcharge of the state" + _DOLLARS,
    "airport_fee_amount": "Fee for pickups at an airport" + _DOLLARS,
    "cbd_congestion_fee_amount": "Charge for driving in the central district" + _DOLLARS + ", as in older files",
    "total_amount": "Everything charged to the passenger, in dollars, without cash tips; never negative",
    "payment_type_desc": "How the passenger paid; Unknown for undocumented codes",
    "rate_code_desc": "Name of the tariff; Unknown for undocumented or missing codes",
    **{f"{role}_{c}": text.format(f"{role} zone") + _ABSENT for role in ("pickup", "dropoff") for c, text in _ZONE.items()},
    "trip_duration_minutes": "Time from pickup to dropoff in minutes, with fractions",
    "average_speed_mph": "Distance over duration in miles per hour; NULL for trips under a second",
    "tip_percentage": "Tip in percent of the fare, to two decimals; NULL if the fare is not above zero or a part is missing",
}
DIM_DESCRIPTIONS = {"location_id": "Id of the zone, as trips refer to it", **{c: text.format("zone") for c, text in _ZONE.items()}}


def describe_columns(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """``df`` with a comment on each column, which is stored with its rows and shown by ``DESCRIBE TABLE``."""
    return df.select(*(F.col(c).alias(c, metadata={"comment": descriptions[c]}) for c in df.columns))


def publish_fact(fact: DataFrame, location: str, table: str = FACT_TABLE) -> DataFrame:
    """Store the trip fact with its descriptions, replacing any earlier copy in full."""
    return publish_table(describe_columns(fact, FACT_DESCRIPTIONS), table, location)


def publish_dim(dim: DataFrame, location: str, table: str = DIM_TABLE) -> DataFrame:
    """Store the zone dimension with its descriptions, replacing any earlier copy in full."""
    return publish_table(describe_columns(dim, DIM_DESCRIPTIONS), table, location)


def document_marts(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Store both marts and list their columns, as read back from the stored tables, as a data dictionary."""
    model, location = TripModel(spark, root), work_root(spark, "marts")
    publish_fact(model.fact(), location)
    publish_dim(model.dim(), location)
    rows = [
        (table, i, field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for table in (FACT_TABLE, DIM_TABLE)
        for i, field in enumerate(spark.table(table).schema, 1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, description string")
