"""Explicit schemas for all inputs, avoiding the cost of schema inference."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from ticketloom.config import DURATIONS, ENTITY_KEYS, FREE_TEXT_COLUMNS

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()

# A field that may hold any JSON value. Tables store it as a JSON string.
_ANY_JSON = VariantType()


def _build_struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


TICKET_SCHEMA = _build_struct(
    id=_LONG,
    created_at=_TIME,
    updated_at=_TIME,
    status=_TEXT,
    assignee_id=_LONG,
    requester_id=_LONG,
    organization_id=_LONG,
    group_id=_LONG,
    priority=_TEXT,
    ticket_type=_TEXT,
    channel=_TEXT,
    problem_id=_LONG,
    followup_of=_LONG,
    tags=ArrayType(_TEXT),
    satisfaction_rating=_ANY_JSON,
    custom_fields=_ANY_JSON,
    **dict.fromkeys(FREE_TEXT_COLUMNS, _TEXT),
)
METRIC_SET_SCHEMA = _build_struct(
    id=_LONG,
    ticket_id=_LONG,
    updated_at=_TIME,
    solved_at=_TEXT,
    replies=_LONG,
    reopens=_LONG,
    **{f"{duration}_time_in_minutes": _ANY_JSON for duration in DURATIONS},
)
USER_SCHEMA = _build_struct(
    id=_LONG,
    updated_at=_TIME,
    name=_TEXT,
    email=_TEXT,
    user_role=_TEXT,
    organization_id=_LONG,
    active=_FLAG,
)
PAGE_SCHEMA = _build_struct(
    page_no=_LONG, fetched_at=_TIME, url=_TEXT, http_status=IntegerType(), body=_TEXT
)
CONTACT_LIST_SCHEMA = _build_struct(
    audience_id=_TEXT,
    organization_id=_LONG,
    data=ArrayType(
        _build_struct(
            email=_TEXT, first_name=_TEXT, last_name=_TEXT, unsubscribed=_FLAG
        )
    ),
)


@dataclass(frozen=True)
class ExportSchema:
    """The fields and data types to read for each export entity.

    With `all_members`, the facts also retain every field found in the tickets and metric sets,
    as JSON strings. Otherwise undeclared fields are ignored.
    """

    tickets: StructType
    metric_sets: StructType
    users: StructType
    all_members: bool = False

    @classmethod
    def from_json(cls, value: dict) -> "ExportSchema":
        """Deserialize a schema from the output of `to_json`."""
        return cls(
            **value | {name: StructType.fromJson(value[name]) for name in ENTITY_KEYS}
        )

    def to_json(self) -> dict:
        """Serialize the schema to a JSON-compatible dict for a store's metadata."""
        entity_schemas = {name: self.record(name).jsonValue() for name in ENTITY_KEYS}
        return entity_schemas | {"all_members": self.all_members}

    def with_all_members(self) -> "ExportSchema":
        """Return a copy that also retains undeclared fields."""
        return replace(self, all_members=True)

    def widen(
        self, tickets: str = "", metric_sets: str = "", users: str = ""
    ) -> "ExportSchema":
        """Return a copy with extra DDL fields, e.g. `tickets="form_version string, via variant"`.

        A field declared here as a string accepts a value of any type and reads it as text.
        """

        def add_fields(schema: StructType, ddl: str) -> StructType:
            return (
                _build_struct(
                    **_get_field_types(schema)
                    | _get_field_types(StructType.fromDDL(ddl))
                )
                if ddl
                else schema
            )

        return replace(
            self,
            tickets=add_fields(self.tickets, tickets),
            metric_sets=add_fields(self.metric_sets, metric_sets),
            users=add_fields(self.users, users),
        )

    def without_free_text(self) -> "ExportSchema":
        """Return a copy that excludes customer-written free-text fields."""
        retained_fields = [
            field for field in self.tickets if field.name not in FREE_TEXT_COLUMNS
        ]
        return replace(self, tickets=StructType(retained_fields))

    def record(self, entity: str) -> StructType:
        """Return the record schema for 'tickets', 'metric_sets' or 'users'."""
        return getattr(self, entity)

    def log(self, entity: str) -> StructType:
        """Return an entity's change log schema: `seq`, `fetched_at`, then its record fields."""
        field_types = {
            name: _TEXT if data_type == _ANY_JSON else data_type
            for name, data_type in _get_field_types(self.record(entity)).items()
        }
        return _build_struct(seq=_LONG, fetched_at=_TIME, **field_types)


DEFAULT_SCHEMA = ExportSchema(TICKET_SCHEMA, METRIC_SET_SCHEMA, USER_SCHEMA)
