"""GTFS-Realtime payload decoding on the executors.

A landed payload row carries one ``FeedMessage`` in protobuf wire format in
its ``content`` column.  :func:`decode_feed` turns every payload into one row
holding the header fields and an ``entities`` array of nested structs, keeping
list order and giving NULL for every unset field.  Everything downstream is
plain Spark: ``inline``/``explode``, ``select`` and higher-order functions.

The message classes are built at run time from a proto2 descriptor, so no
generated bindings are needed; only the ``protobuf`` runtime has to be present
on the executors.  A caller with a different feed layout can pass its own
serialized ``FileDescriptorProto``.

A payload is rejected as a whole (``error`` set, ``entities`` NULL) when it
does not parse, when a required field is missing, or when a string field
holds bytes that are not UTF-8.  Other payloads of the same batch are
unaffected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field layout of the GTFS-Realtime messages that are read (proto2).
# Each entry is (message, [(field, number, label, type), ...]); a type that is
# not a scalar keyword names another message of this list.  Enum fields are
# declared as int32 so that every numeric code survives decoding unchanged.
FEED_MESSAGES: list[tuple[str, list[tuple[str, int, str, str]]]] = [
    ("FeedMessage", [
        ("header", 1, "required", "FeedHeader"),
        ("entity", 2, "repeated", "FeedEntity"),
    ]),
    ("FeedHeader", [
        ("gtfs_realtime_version", 1, "required", "string"),
        ("incrementality", 2, "optional", "int32"),
        ("timestamp", 3, "optional", "uint64"),
    ]),
    ("FeedEntity", [
        ("id", 1, "required", "string"),
        ("is_deleted", 2, "optional", "bool"),
        ("trip_update", 3, "optional", "TripUpdate"),
        ("vehicle", 4, "optional", "VehiclePosition"),
        ("alert", 5, "optional", "Alert"),
    ]),
    ("TripUpdate", [
        ("trip", 1, "required", "TripDescriptor"),
        ("stop_time_update", 2, "repeated", "StopTimeUpdate"),
        ("vehicle", 3, "optional", "VehicleDescriptor"),
        ("timestamp", 4, "optional", "uint64"),
        ("delay", 5, "optional", "int32"),
    ]),
    ("StopTimeEvent", [
        ("delay", 1, "optional", "int32"),
        ("time", 2, "optional", "int64"),
        ("uncertainty", 3, "optional", "int32"),
    ]),
    ("StopTimeUpdate", [
        ("stop_sequence", 1, "optional", "uint32"),
        ("arrival", 2, "optional", "StopTimeEvent"),
        ("departure", 3, "optional", "StopTimeEvent"),
        ("stop_id", 4, "optional", "string"),
        ("schedule_relationship", 5, "optional", "int32"),
    ]),
    ("TripDescriptor", [
        ("trip_id", 1, "optional", "string"),
        ("start_time", 2, "optional", "string"),
        ("start_date", 3, "optional", "string"),
        ("schedule_relationship", 4, "optional", "int32"),
        ("route_id", 5, "optional", "string"),
        ("direction_id", 6, "optional", "uint32"),
    ]),
    ("VehicleDescriptor", [
        ("id", 1, "optional", "string"),
        ("label", 2, "optional", "string"),
        ("license_plate", 3, "optional", "string"),
    ]),
    ("VehiclePosition", [
        ("trip", 1, "optional", "TripDescriptor"),
        ("position", 2, "optional", "Position"),
        ("current_stop_sequence", 3, "optional", "uint32"),
        ("current_status", 4, "optional", "int32"),
        ("timestamp", 5, "optional", "uint64"),
        ("stop_id", 7, "optional", "string"),
        ("vehicle", 8, "optional", "VehicleDescriptor"),
    ]),
    ("Position", [
        ("latitude", 1, "required", "float"),
        ("longitude", 2, "required", "float"),
        ("bearing", 3, "optional", "float"),
        ("odometer", 4, "optional", "double"),
        ("speed", 5, "optional", "float"),
    ]),
    ("Alert", [
        ("active_period", 1, "repeated", "TimeRange"),
        ("informed_entity", 5, "repeated", "EntitySelector"),
        ("cause", 6, "optional", "int32"),
        ("effect", 7, "optional", "int32"),
        ("url", 8, "optional", "TranslatedString"),
        ("header_text", 10, "optional", "TranslatedString"),
        ("description_text", 11, "optional", "TranslatedString"),
        ("severity_level", 14, "optional", "int32"),
    ]),
    ("TimeRange", [
        ("start", 1, "optional", "uint64"),
        ("end", 2, "optional", "uint64"),
    ]),
    ("EntitySelector", [
        ("agency_id", 1, "optional", "string"),
        ("route_id", 2, "optional", "string"),
        ("trip", 3, "optional", "TripDescriptor"),
        ("stop_id", 5, "optional", "string"),
    ]),
    ("TranslatedString", [
        ("translation", 1, "repeated", "Translation"),
    ]),
    ("Translation", [
        ("text", 1, "required", "string"),
        ("language", 2, "optional", "string"),
    ]),
]

PACKAGE = "transit_realtime"

KINDS = ("trip_update", "vehicle", "alert")

# Entities held as Python objects at one time; these take far more room than the same entities in Arrow arrays.
ENTITIES_AT_ONCE = 64


def feed_descriptor_bytes() -> bytes:
    """Serialized ``FileDescriptorProto`` of :data:`FEED_MESSAGES`."""
    from google.protobuf import descriptor_pb2 as d

    fdp = d.FileDescriptorProto(name="transit_feed.proto", package=PACKAGE, syntax="proto2")
    scalar = {
        "string": d.FieldDescriptorProto.TYPE_STRING,
        "int32": d.FieldDescriptorProto.TYPE_INT32,
        "int64": d.FieldDescriptorProto.TYPE_INT64,
        "uint32": d.FieldDescriptorProto.TYPE_UINT32,
        "uint64": d.FieldDescriptorProto.TYPE_UINT64,
        "float": d.FieldDescriptorProto.TYPE_FLOAT,
        "double": d.FieldDescriptorProto.TYPE_DOUBLE,
        "bool": d.FieldDescriptorProto.TYPE_BOOL,
    }
    labels = {
        "optional": d.FieldDescriptorProto.LABEL_OPTIONAL,
        "required": d.FieldDescriptorProto.LABEL_REQUIRED,
        "repeated": d.FieldDescriptorProto.LABEL_REPEATED,
    }
    for message, fields in FEED_MESSAGES:
        mt = fdp.message_type.add(name=message)
        for name, number, label, kind in fields:
            f = mt.field.add(name=name, number=number, label=labels[label])
            if kind in scalar:
                f.type = scalar[kind]
            else:
                f.type = d.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".{PACKAGE}.{kind}"
    return fdp.SerializeToString()


class _ClassCache(dict):
    """Per-process cache of message classes; it pickles as an empty cache,
    since generated classes cannot travel to the executors."""

    def __reduce__(self):
        return (_ClassCache, ())


_CLASS_CACHE: dict[bytes, type] = _ClassCache()


def feed_message_class(descriptor: bytes | None = None):
    """The ``FeedMessage`` class for a serialized descriptor, cached per process."""
    key = descriptor or feed_descriptor_bytes()
    cls = _CLASS_CACHE.get(key)
    if cls is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        fdp = descriptor_pb2.FileDescriptorProto.FromString(key)
        pool = descriptor_pool.DescriptorPool()
        pool.Add(fdp)
        cls = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{fdp.package}.FeedMessage"))
        _CLASS_CACHE[key] = cls
    return cls


# ---------------------------------------------------------------------------
# Spark schema of a decoded payload
# ---------------------------------------------------------------------------

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIP = _struct(
    ("trip_id", T.StringType()), ("route_id", T.StringType()), ("start_time", T.StringType()),
    ("start_date", T.StringType()), ("schedule_relationship", T.LongType()),
    ("direction_id", T.LongType()),
)
VEHICLE_DESCRIPTOR = _struct(("id", T.StringType()), ("label", T.StringType()))
STOP_TIME_EVENT = _struct(("delay", T.LongType()), ("time", T.LongType()))
STOP_TIME_UPDATE = _struct(
    ("stop_sequence", T.LongType()), ("stop_id", T.StringType()),
    ("arrival", STOP_TIME_EVENT), ("departure", STOP_TIME_EVENT),
    ("schedule_relationship", T.LongType()),
)
TRIP_UPDATE = _struct(
    ("trip", TRIP), ("vehicle", VEHICLE_DESCRIPTOR),
    ("stop_time_update", T.ArrayType(STOP_TIME_UPDATE, False)),
    ("timestamp", T.LongType()), ("delay", T.LongType()),
)
POSITION = _struct(
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("bearing", T.DoubleType()), ("speed", T.DoubleType()),
)
VEHICLE_POSITION = _struct(
    ("trip", TRIP), ("vehicle", VEHICLE_DESCRIPTOR), ("position", POSITION),
    ("current_stop_sequence", T.LongType()), ("current_status", T.LongType()),
    ("timestamp", T.LongType()), ("stop_id", T.StringType()),
)
TIME_RANGE = _struct(("start", T.LongType()), ("end", T.LongType()))
SELECTOR = _struct(
    ("agency_id", T.StringType()), ("route_id", T.StringType()),
    ("stop_id", T.StringType()), ("trip", TRIP),
)
TRANSLATION = _struct(("text", T.StringType()), ("language", T.StringType()))
ALERT = _struct(
    ("active_period", T.ArrayType(TIME_RANGE, False)),
    ("informed_entity", T.ArrayType(SELECTOR, False)),
    ("cause", T.LongType()), ("effect", T.LongType()),
    ("header_text", T.ArrayType(TRANSLATION, False)),
    ("description_text", T.ArrayType(TRANSLATION, False)),
    ("severity_level", T.LongType()),
)
ENTITY = _struct(
    ("id", T.StringType()), ("trip_update", TRIP_UPDATE),
    ("vehicle", VEHICLE_POSITION), ("alert", ALERT),
)

DECODED_FIELDS = [
    T.StructField("content_length", T.IntegerType(), False),
    T.StructField("error", T.StringType(), True),
    T.StructField("header_version", T.StringType(), True),
    T.StructField("header_timestamp", T.LongType(), True),
    T.StructField("entities", T.ArrayType(ENTITY, False), True),
]


# ---------------------------------------------------------------------------
# Python side: message -> plain dicts (runs inside tasks)
# ---------------------------------------------------------------------------

class InvalidField(ValueError):
    """A string field holding bytes that are not UTF-8, or a whole number that no column can hold."""


def _check_fields(msg) -> None:
    """Raise :class:`InvalidField` if any set string field below ``msg`` is not UTF-8, or any number exceeds 63 bits.

    The runtime leaves proto2 strings unvalidated and hands back ``bytes``
    for them, so the check walks the set fields once.
    """
    for fd, value in msg.ListFields():
        if fd.type == fd.TYPE_STRING:
            values = value if fd.is_repeated else (value,)
            for v in values:
                if isinstance(v, bytes):
                    raise InvalidField(f"invalid UTF-8 in {fd.full_name}")
        elif fd.type == fd.TYPE_UINT64:
            if max(value if fd.is_repeated else (value,)) >= 1 << 63:
                raise InvalidField(f"number out of range in {fd.full_name}")
        elif fd.type == fd.TYPE_MESSAGE:
            if fd.is_repeated:
                for v in value:
                    _check_fields(v)
            else:
                _check_fields(value)


def _opt(msg, name):
    return getattr(msg, name) if msg.HasField(name) else None


def _trip(t) -> dict:
    return {
        "trip_id": _opt(t, "trip_id"),
        "route_id": _opt(t, "route_id"),
        "start_time": _opt(t, "start_time"),
        "start_date": _opt(t, "start_date"),
        "schedule_relationship": _opt(t, "schedule_relationship"),
        "direction_id": _opt(t, "direction_id"),
    }


def _vehicle_descriptor(v) -> dict:
    return {"id": _opt(v, "id"), "label": _opt(v, "label")}


def _event(e) -> dict:
    return {"delay": _opt(e, "delay"), "time": _opt(e, "time")}


def _translations(msg, name) -> list:
    if not msg.HasField(name):
        return []
    return [{"text": t.text, "language": _opt(t, "language")} for t in getattr(msg, name).translation]


def _trip_update(tu) -> dict:
    return {
        "trip": _trip(tu.trip),
        "vehicle": _vehicle_descriptor(tu.vehicle) if tu.HasField("vehicle") else None,
        "stop_time_update": [
            {
                "stop_sequence": _opt(s, "stop_sequence"),
                "stop_id": _opt(s, "stop_id"),
                "arrival": _event(s.arrival) if s.HasField("arrival") else None,
                "departure": _event(s.departure) if s.HasField("departure") else None,
                "schedule_relationship": _opt(s, "schedule_relationship"),
            }
            for s in tu.stop_time_update
        ],
        "timestamp": _opt(tu, "timestamp"),
        "delay": _opt(tu, "delay"),
    }


def _vehicle(v) -> dict:
    if v.HasField("position"):
        p = v.position
        position = {
            "latitude": p.latitude,
            "longitude": p.longitude,
            "bearing": _opt(p, "bearing"),
            "speed": _opt(p, "speed"),
        }
    else:
        position = None
    return {
        "trip": _trip(v.trip) if v.HasField("trip") else None,
        "vehicle": _vehicle_descriptor(v.vehicle) if v.HasField("vehicle") else None,
        "position": position,
        "current_stop_sequence": _opt(v, "current_stop_sequence"),
        "current_status": _opt(v, "current_status"),
        "timestamp": _opt(v, "timestamp"),
        "stop_id": _opt(v, "stop_id"),
    }


def _alert(a) -> dict:
    return {
        "active_period": [{"start": _opt(p, "start"), "end": _opt(p, "end")} for p in a.active_period],
        "informed_entity": [
            {
                "agency_id": _opt(s, "agency_id"),
                "route_id": _opt(s, "route_id"),
                "stop_id": _opt(s, "stop_id"),
                "trip": _trip(s.trip) if s.HasField("trip") else None,
            }
            for s in a.informed_entity
        ],
        "cause": _opt(a, "cause"),
        "effect": _opt(a, "effect"),
        "header_text": _translations(a, "header_text"),
        "description_text": _translations(a, "description_text"),
        "severity_level": _opt(a, "severity_level"),
    }


def parse_message(content: bytes | None, cls):
    """``(error, message)`` of one payload; a rejected one has no message, and ``error`` names the reason."""
    if content is None:
        return "no content", None
    msg = cls()
    try:
        msg.ParseFromString(content)
    except Exception as exc:  # the runtime raises DecodeError or RuntimeError
        return f"not a feed message: {exc}", None
    if not msg.IsInitialized():
        missing = ", ".join(msg.FindInitializationErrors()[:5])
        return f"missing required fields: {missing}", None
    try:
        _check_fields(msg)
    except InvalidField as exc:
        return str(exc), None
    return None, msg


def message_entities(msg, kinds: Sequence[str] = KINDS) -> Iterator[dict]:
    """The entities of a message in list order, made one at a time.

    Only the entity kinds in ``kinds`` are materialised; the others stay NULL.
    """
    want_tu, want_vp, want_al = ("trip_update" in kinds, "vehicle" in kinds, "alert" in kinds)
    for e in msg.entity:
        tu, vp, al = e.HasField("trip_update"), e.HasField("vehicle"), e.HasField("alert")
        yield {
            "id": e.id,
            "trip_update": _trip_update(e.trip_update) if want_tu and tu else None,
            "vehicle": _vehicle(e.vehicle) if want_vp and vp else None,
            "alert": _alert(e.alert) if want_al and al else None,
            # presence flags keep the kind visible even when it is not materialised
            "kinds": {"has_trip_update": tu, "has_vehicle": vp, "has_alert": al},
        }


# ---------------------------------------------------------------------------
# Spark side
# ---------------------------------------------------------------------------

KIND_FLAGS = _struct(("has_trip_update", T.BooleanType()), ("has_vehicle", T.BooleanType()),
                     ("has_alert", T.BooleanType()))
ENTITY_WITH_FLAGS = T.StructType(ENTITY.fields + [T.StructField("kinds", KIND_FLAGS, True)])
DECODED_FIELDS_WITH_FLAGS = DECODED_FIELDS[:-1] + [
    T.StructField("entities", T.ArrayType(ENTITY_WITH_FLAGS, False), True)
]


def payload_chunks(batch: pa.RecordBatch, content_col: str, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch``, each closed as soon as it has ``rows`` rows or ``size`` bytes of content."""
    start = held = 0
    for end, length in enumerate(pc.binary_length(batch.column(content_col)).to_pylist(), 1):
        held += length or 0
        if end - start == rows or held >= size or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, held = end, 0


def decode_feed(
    payloads: DataFrame,
    kinds: Iterable[str] = KINDS,
    descriptor: bytes | None = None,
    content_col: str = "content",
    rows_per_chunk: int = 256,
    bytes_per_chunk: int = 1 << 20,
) -> DataFrame:
    """Decode the protobuf ``content`` of each payload row.

    Every other input column passes through unchanged and ``content`` is
    dropped.  Added columns: ``content_length`` (0 for NULL), ``error`` (NULL
    when the payload decoded), ``header_version``, ``header_timestamp`` and
    ``entities``.  Each entity carries ``kinds``, presence flags of its three
    sub-messages, so counts stay right when only some kinds are materialised.

    Runs as one narrow ``mapInArrow`` stage; select only the columns needed
    and filter on status before calling it, since Catalyst cannot push
    through the Python boundary.  Output is emitted after ``rows_per_chunk``
    payloads or ``bytes_per_chunk`` bytes of content, whichever comes first,
    and entities become Arrow data a few at a time, so a worker's memory
    does not grow with the number of payloads or of their entities.
    """
    from pyspark import cloudpickle
    from pyspark.sql.pandas.types import to_arrow_schema

    # ship this module's code with the task so executors need no install of it
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kinds = tuple(kinds)
    for k in kinds:
        if k not in KINDS:
            raise ValueError(f"unknown entity kind {k!r}")
    descriptor = descriptor or feed_descriptor_bytes()
    passthrough = [f for f in payloads.schema.fields if f.name != content_col]
    out_schema = T.StructType(passthrough + DECODED_FIELDS_WITH_FLAGS)
    arrow_decoded = to_arrow_schema(T.StructType(DECODED_FIELDS_WITH_FLAGS))
    entity_lists = arrow_decoded.field("entities").type
    names = [f.name for f in passthrough]

    def decode(part: pa.RecordBatch, cls) -> pa.RecordBatch:
        lengths, errors, versions, stamps, ends, arrays = [], [], [], [], [0], []
        for content in part.column(content_col):
            content = content.as_py()
            err, msg = parse_message(content, cls)
            lengths.append(0 if content is None else len(content))
            errors.append(err)
            versions.append(None if err else msg.header.gtfs_realtime_version)
            stamps.append(None if err else _opt(msg.header, "timestamp"))
            ends.append(ends[-1])
            for few in batched(() if err else message_entities(msg, kinds), ENTITIES_AT_ONCE):
                arrays.append(pa.array(few, type=entity_lists.value_type))
                ends[-1] += len(few)
        entities = pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.concat_arrays(arrays or [pa.array([], entity_lists.value_type)]),
            type=entity_lists, mask=pa.array([err is not None for err in errors]),
        )
        decoded = [pa.array(values, type=arrow_decoded.field(i).type) for i, values in enumerate((lengths, errors, versions, stamps))]
        return pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *decoded, entities], names=[*names, *arrow_decoded.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls = feed_message_class(descriptor)
        for batch in batches:
            for part in payload_chunks(batch, content_col, rows_per_chunk, bytes_per_chunk):
                yield decode(part, cls)

    return payloads.mapInArrow(run, out_schema)
