"""Declared schemas of the stored tables.

Inputs are read with these schemas instead of inferring types per file, so a
blank column never turns a code into ``600401000.0`` and files with different
column orders cannot be misaligned.
"""

from pyspark.sql import types as T

MEASURE_COLUMNS = [
    "area_partially_damaged_ha", "area_totally_damaged_ha", "area_total_affected_ha",
    "farmers_affected", "volume_loss_mt",
    "losses_php_production_cost", "losses_php_farm_gate", "losses_php_grand_total",
]

# The clean fact table ("disasters"), in its stored column order.
DISASTER_FIELDS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("event_date_start", T.DateType()),
    T.StructField("event_date_end", T.DateType()),
    T.StructField("province", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("psgc_code", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("disaster_type_raw", T.StringType()),
    T.StructField("disaster_category", T.StringType()),
    T.StructField("disaster_name", T.StringType()),
    T.StructField("area_partially_damaged_ha", T.DoubleType()),
    T.StructField("area_totally_damaged_ha", T.DoubleType()),
    T.StructField("area_total_affected_ha", T.DoubleType()),
    T.StructField("farmers_affected", T.LongType()),
    T.StructField("volume_loss_mt", T.DoubleType()),
    T.StructField("losses_php_production_cost", T.DoubleType()),
    T.StructField("losses_php_farm_gate", T.DoubleType()),
    T.StructField("losses_php_grand_total", T.DoubleType()),
    T.StructField("sanitation_remarks", T.StringType()),
]
DISASTERS = T.StructType(DISASTER_FIELDS)
DISASTER_COLUMNS = [f.name for f in DISASTER_FIELDS]

# Loss rows as they arrive through the inbox: the fact columns plus the
# provenance of the load (inbox file, report id inside it, load time).
LOSS_EVENTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + DISASTER_FIELDS
)
LOSS_EVENT_COLUMNS = [f.name for f in LOSS_EVENTS.fields]

# Raw loss workbook rows: every cell kept as typed text.
LOSS_SHEET_ROWS = T.StructType(
    [
        T.StructField("sheet_row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row_number", T.LongType()),
        T.StructField("year_original", T.StringType()),
        T.StructField("date_range_str", T.StringType()),
        T.StructField("native_date", T.DateType()),
    ]
    + [T.StructField(c, T.StringType()) for c in [
        "province", "municipality", "commodity", "disaster_type_raw", "disaster_category",
        "disaster_name", "area_totally_damaged_ha", "area_partially_damaged_ha",
        "area_total_affected_ha", "farmers_affected", "losses_php_grand_total",
        "losses_php_production_cost", "losses_php_farm_gate", "volume_loss_mt"]]
)
SHEET_CELL_COLUMNS = [f.name for f in LOSS_SHEET_ROWS.fields][3:]

# Error rows written by the cleaning step: all text.
REJECTED_ROW_COLUMNS = [
    "error_file", "source_row_number", "year", "event_date_start", "event_date_end",
    "province", "municipality", "psgc_code", "commodity", "disaster_type_raw",
    "disaster_category", "disaster_name", "area_partially_damaged_ha",
    "area_totally_damaged_ha", "area_total_affected_ha", "farmers_affected",
    "volume_loss_mt", "losses_php_production_cost", "losses_php_farm_gate",
    "losses_php_grand_total", "sanitation_remarks", "error_reason",
]
REJECTED_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in REJECTED_ROW_COLUMNS])

# The quarantine table, in its stored column order.
QUARANTINE = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("event_date_start", T.DateType()),
    T.StructField("event_date_end", T.DateType()),
    T.StructField("province", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("disaster_category", T.StringType()),
    T.StructField("disaster_name", T.StringType()),
    T.StructField("area_partially_damaged_ha", T.DoubleType()),
    T.StructField("area_totally_damaged_ha", T.DoubleType()),
    T.StructField("area_total_affected_ha", T.DoubleType()),
    T.StructField("farmers_affected", T.LongType()),
    T.StructField("losses_php_production_cost", T.DoubleType()),
    T.StructField("losses_php_farm_gate", T.DoubleType()),
    T.StructField("losses_php_grand_total", T.DoubleType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("disaster_type_raw", T.StringType()),
    T.StructField("sanitation_remarks", T.StringType()),
])
# Columns an error file must carry to be loaded (the optional two come last).
QUARANTINE_REQUIRED = [f.name for f in QUARANTINE.fields][:17]

REGISTRY = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("registered_rice_farmers", T.LongType()),
    T.StructField("total_declared_rice_area_ha", T.DoubleType()),
])

REGISTRY_SHEET_ROWS = T.StructType([
    T.StructField("sheet_row_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("municipality_brgy", T.StringType()),
    T.StructField("rice_farmer_count", T.StringType()),
    T.StructField("declared_rice_area", T.StringType()),
])

PLACE_CODES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("municipality_name", T.StringType()),
    T.StructField("psgc_code", T.StringType()),
])

BOUNDARY_FEATURES = T.StructType([
    T.StructField("feature_no", T.LongType()),
    T.StructField("properties", T.StructType([
        T.StructField("adm2_en", T.StringType()),
        T.StructField("adm3_en", T.StringType()),
        T.StructField("adm3_psgc", T.StringType()),
    ])),
    T.StructField("geometry", T.StringType()),
])

# Columns the strict import requires in every inbox file.
STRICT_REQUIRED = ["year", "event_date_start", "province", "municipality", "losses_php_grand_total"]
# Columns the lenient import requires.
LENIENT_REQUIRED = ["event_date_start", "event_date_end"]
