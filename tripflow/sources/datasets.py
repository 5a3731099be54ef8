"""What each trip dataset looks like: its time, zone and measure columns.

A :class:`DatasetSpec` names the columns that jobs rely on, so that one
rollup or report can run over yellow, green, for-hire (fhv) and high-volume
for-hire (fhvhv) records alike.  Other columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns every trip table carries: the month of the file a row was filed in.
SOURCE_PERIOD = ("src_year", "src_month")


@dataclass(frozen=True)
class DatasetSpec:
    """Column roles of one trip dataset.

    ``averages`` maps an output column of the hourly rollup to the input
    column whose non-NULL values it averages; ``tip`` and ``fare`` give the
    per-trip tip ratio, averaged into ``avg_tip_perc``.
    """

    name: str
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    first_month: tuple[int, int]
    averages: tuple[tuple[str, str], ...] = ()
    tip: str | None = None
    fare: str | None = None
    declared: T.StructType | None = field(default=None, compare=False)


# Declared types of the yellow columns the rollup and model use.
YELLOW_DECLARED = T.StructType(
    [
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_month", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)

# Every column of a yellow trip file as the lake stores it, with its file month.
YELLOW_RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_month", T.IntegerType()),
    ]
)

YELLOW = DatasetSpec(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    first_month=(2010, 11),
    averages=(("avg_passenger_count", "passenger_count"), ("avg_trip_distance", "trip_distance")),
    tip="tip_amount",
    fare="fare_amount",
    declared=YELLOW_DECLARED,
)

GREEN = DatasetSpec(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    first_month=(2013, 11),
    averages=(("avg_passenger_count", "passenger_count"), ("avg_trip_distance", "trip_distance")),
    tip="tip_amount",
    fare="fare_amount",
)

FHV = DatasetSpec(
    name="fhv",
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
    first_month=(2018, 12),
)

FHVHV = DatasetSpec(
    name="fhvhv",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    first_month=(2019, 2),
    averages=(("avg_trip_miles", "trip_miles"),),
    tip="tips",
    fare="base_passenger_fare",
)

DATASETS: dict[str, DatasetSpec] = {s.name: s for s in (YELLOW, GREEN, FHV, FHVHV)}

# Trip tables of a table folder, by dataset; yellow_text_trips holds the
# text-era yellow months read from CSV.
TRIP_TABLES = {
    "yellow": ("yellow_trips", "yellow_text_trips"),
    "green": ("green_trips",),
    "fhv": ("fhv_trips",),
    "fhvhv": ("fhvhv_trips",),
}

# Schema of the published hourly route rollup; year and month are its
# partition columns.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("qty", T.LongType()),
        T.StructField("avg_passenger_count", T.DoubleType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
        T.StructField("avg_tip_perc", T.DoubleType()),
    ]
)

ROLLUP_KEYS = ("year", "month", "day", "hour", "dow", "PULocationID", "DOLocationID")


def rollup_schema(ds: DatasetSpec) -> T.StructType:
    """Declared schema of a dataset's published hourly route rollup."""
    fields = [f for f in ROLLUP_SCHEMA.fields[:8]]
    fields += [T.StructField(out, T.DoubleType()) for out, _ in ds.averages]
    if ds.tip:
        fields.append(T.StructField("avg_tip_perc", T.DoubleType()))
    return T.StructType(fields)


def trip_schema(ds: DatasetSpec) -> T.StructType:
    """Declared types of the trip columns that a dataset's rollup uses."""
    if ds.declared is not None:
        return ds.declared
    times, zones = (ds.pickup, ds.dropoff), (ds.pickup_zone, ds.dropoff_zone)
    numbers = [*(column for _, column in ds.averages), *filter(None, (ds.tip, ds.fare))]
    return T.StructType(
        [T.StructField(name, T.TimestampNTZType()) for name in times]
        + [T.StructField(name, T.IntegerType()) for name in zones]
        + [T.StructField(name, T.DoubleType()) for name in numbers]
    )


def spec(name: str) -> DatasetSpec:
    """The spec of dataset ``name`` (yellow, green, fhv or fhvhv)."""
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}") from None
