"""Raw, typed and stored schemas for incident records."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The feed's string fields, in source order. "no_flame_spead" is the feed's own spelling.
TEXT_FIELDS = tuple("""
    incident_number exposure_number id address incident_date call_number
    alarm_dttm arrival_dttm close_dttm
    city zipcode battalion station_area box
    suppression_units suppression_personnel ems_units ems_personnel other_units other_personnel
    first_unit_on_scene
    fire_fatalities fire_injuries civilian_fatalities civilian_injuries number_of_alarms
    primary_situation mutual_aid action_taken_primary action_taken_secondary action_taken_other
    detector_alerted_occupants property_use
    area_of_fire_origin ignition_cause ignition_factor_primary ignition_factor_secondary
    heat_source item_first_ignited human_factors_associated_with_ignition
    structure_type structure_status floor_of_fire_origin fire_spread no_flame_spead
    number_of_floors_with_minimum_damage number_of_floors_with_significant_damage
    number_of_floors_with_heavy_damage number_of_floors_with_extreme_damage
    detectors_present detector_type detector_operation detector_effectiveness detector_failure_reason
    automatic_extinguishing_system_present automatic_extinguishing_system_type
    automatic_extinguishing_system_performance automatic_extinguishing_system_failure_reason
    number_of_sprinkler_heads_operating
    supervisor_district neighborhood_district
    """.split())

# Integer fields, grouped by what they count. They arrive as strings like all other fields.
CREW_FIELDS = (
    "suppression_units",
    "suppression_personnel",
    "ems_units",
    "ems_personnel",
    "other_units",
    "other_personnel",
)
CASUALTY_FIELDS = (
    "fire_fatalities",
    "fire_injuries",
    "civilian_fatalities",
    "civilian_injuries",
)
FLOOR_DAMAGE_FIELDS = tuple(
    name for name in TEXT_FIELDS if name.startswith("number_of_floors_with_")
)
MEASURE_FIELDS = (*CREW_FIELDS, *CASUALTY_FIELDS, "number_of_alarms")
INTEGER_FIELDS = (
    "incident_number",
    "exposure_number",
    *MEASURE_FIELDS,
    "floor_of_fire_origin",
    *FLOOR_DAMAGE_FIELDS,
    "number_of_sprinkler_heads_operating",
)

DAY = "incident_day"
DISTRICT = "neighborhood_district"
BATTALION = "battalion"
AREA_KEYS = (DISTRICT, BATTALION)


def build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base``, appending ``fields`` as nullable fields."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


POINT_TYPE = build_struct(type=StringType(), coordinates=ArrayType(StringType()))
RAW_SCHEMA = build_struct(**dict.fromkeys(TEXT_FIELDS, StringType()), point=POINT_TYPE)
TYPED_SCHEMA = build_struct(
    **{
        name: IntegerType() if name in INTEGER_FIELDS else StringType()
        for name in TEXT_FIELDS
    },
    point=POINT_TYPE,
)
STORED_SCHEMA = build_struct(TYPED_SCHEMA, incident_day=DateType())
RECORD_FIELDS = tuple(RAW_SCHEMA.names)
