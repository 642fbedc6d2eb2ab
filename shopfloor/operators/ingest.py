"""Landing of raw messages, JSON encoding and the sensor-file mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType, VariantType

from shopfloor.functions import failure_type_from_flags
from shopfloor.schema import EVENT_COLUMNS, EVENT_FIELDS
from shopfloor.settings import SOURCE_SYSTEM


def stamp_lineage(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Prefix the topic coordinates with ``kafka_``, stamp the landing time and
    source, and decode the payload to text.

    Invalid UTF-8 bytes become U+FFFD; a null payload stays null. ``clock``
    defaults to the processing time, which Spark fixes once per micro-batch.
    """
    clock = clock if clock is not None else F.current_timestamp()
    return messages.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        clock.alias("ingestion_timestamp"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("json_text"),
    )


# Follows the payload in the array that is parsed, so that an object with anything else before or after it is told apart.
END = StructField("_end", IntegerType())
# Text and double fields are read as variants, which keep the JSON type that was written.
PAYLOAD_FIELDS = StructType(
    [*(StructField(f.name, f.dataType if isinstance(f.dataType, IntegerType) else VariantType()) for f in EVENT_FIELDS), END]
)
DOUBLE_COLUMNS = [f.name for f in EVENT_FIELDS if isinstance(f.dataType, DoubleType)]


def _typed(event: Column, field: StructField) -> Column:
    """A parsed field, null where its JSON type is not the field's."""
    value = event[field.name]
    if isinstance(field.dataType, IntegerType):
        return value
    written = F.schema_of_variant(value)
    fits = written == "STRING" if isinstance(field.dataType, StringType) else ~written.isin("STRING", "BOOLEAN")
    return F.when(fits, F.try_variant_get(value, "$", field.dataType.simpleString()))


def parse_payload(json_text: Column) -> Column:
    """Parse JSON text into the sixteen-field event struct.

    Permissive parsing keeps every row: a field of the wrong JSON type is null
    on its own (a number in a text field, a quoted number or "NaN"), a bare NaN
    reads as NaN, unknown keys are ignored, and text that is not one JSON
    object gives all sixteen fields null.
    """
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    found = F.from_json(F.concat(F.lit("["), json_text, F.lit(f',{{"{END.name}":1}}]')), ArrayType(PAYLOAD_FIELDS), options)

    def event(objects: Column) -> Column:
        alone = (F.size(objects) == 2) & (objects[1][END.name] == 1)
        return F.when(alone, F.struct(*[_typed(objects[0], f).alias(f.name) for f in EVENT_FIELDS]))

    # A lambda's argument is computed once, so the text is parsed once for all fields.
    return F.transform(F.array(found), event)[0]


def parse_events(stamped: DataFrame) -> DataFrame:
    """Replace ``json_text`` by the sixteen parsed event fields (bronze layout)."""
    lineage = [c for c in stamped.columns if c != "json_text"]
    return stamped.select(*lineage, parse_payload(F.col("json_text")).alias("_event")).select(
        *lineage, *[F.col("_event")[c].alias(c) for c in EVENT_COLUMNS]
    )


def land_messages(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Topic messages to bronze rows: lineage stamp, then parse. Drops nothing."""
    return parse_events(stamp_lineage(messages, clock))


def parse_message_fields(messages: DataFrame) -> DataFrame:
    """Topic coordinates plus the sixteen parsed fields, without lineage stamps."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return messages.select(
        "partition", "offset", parse_payload(text).alias("_event")
    ).select("partition", "offset", *[F.col("_event")[c].alias(c) for c in EVENT_COLUMNS])


def event_json(fields: list[str] | None = None) -> Column:
    """One JSON object holding the event fields, nulls written as JSON null and NaN bare.

    A quote inside a text value is escaped, so only the double fields themselves
    can match the pattern that takes the quotes off NaN and the infinities.
    """
    fields = fields or EVENT_COLUMNS
    quoted = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return F.regexp_replace(quoted, f'"({"|".join(DOUBLE_COLUMNS)})":"(NaN|-?Infinity)"', '"$1":$2')


def encode_events(bronze: DataFrame) -> DataFrame:
    """Serialise each bronze row's sixteen event fields to one JSON message value."""
    return bronze.select("kafka_partition", "kafka_offset", "ingestion_timestamp", event_json().alias("value"))


def sensor_event_fields(sensor: DataFrame) -> DataFrame:
    """Map sensor-file columns to the event fields they become, keyed by ``udi``."""
    return sensor.select(
        "udi",
        F.col("product_id").alias("machine_id"),
        F.col("type").alias("product_type"),
        F.col("air_temperature_k").cast("double").alias("air_temperature"),
        F.col("process_temperature_k").cast("double").alias("process_temperature"),
        F.col("rotational_speed_rpm").cast("int").alias("rpm"),
        F.col("torque_nm").cast("double").alias("torque"),
        F.col("tool_wear_min").cast("int").alias("tool_wear"),
        F.col("machine_failure").cast("int").alias("machine_failure"),
    )


def decode_failure_flags(sensor: DataFrame) -> DataFrame:
    """Each reading's failure type from its five flags (first set flag wins)."""
    return sensor.select("udi", failure_type_from_flags().alias("failure_type"))


def sensor_events(
    sensor: DataFrame,
    context: dict[str, Column | str | None] | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Sensor readings as telemetry events.

    ``context`` supplies the plant, line, work centre, shift, operator and
    order fields (constants or columns); missing ones are null. ``event_time``
    is the send time as ISO-8601 text with microseconds and no zone.
    """
    context = context or {}
    clock = clock if clock is not None else F.current_timestamp()

    def ctx(name: str) -> Column:
        value = context.get(name)
        if isinstance(value, Column):
            return value.cast("string").alias(name)
        return F.lit(value).cast("string").alias(name)

    return sensor.select(
        "udi",
        F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_time"),
        ctx("plant"),
        ctx("production_line"),
        ctx("work_center"),
        ctx("shift"),
        ctx("operator_id"),
        ctx("production_order"),
        F.col("product_id").alias("machine_id"),
        F.col("type").alias("product_type"),
        F.col("air_temperature_k").cast("double").alias("air_temperature"),
        F.col("process_temperature_k").cast("double").alias("process_temperature"),
        F.col("rotational_speed_rpm").cast("int").alias("rpm"),
        F.col("torque_nm").cast("double").alias("torque"),
        F.col("tool_wear_min").cast("int").alias("tool_wear"),
        F.col("machine_failure").cast("int").alias("machine_failure"),
        failure_type_from_flags().alias("failure_type"),
    )


def publishable(events: DataFrame) -> DataFrame:
    """Events plus a null message key and the JSON message value."""
    return events.withColumns({"key": F.lit(None).cast("binary"), "value": event_json()})
