"""Declared shape of the operations tables.

Each stored table has a primary key (its first column), required columns,
references to parent tables and UTF-8 byte limits on its text columns.
Integrity checks, loaders and write rules read these declarations instead of
repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def data_type(name: str) -> T.DataType:
    """Spark type for a type name as used in this package (``decimal(p,s)`` included)."""
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct(columns) -> T.StructType:
    """StructType from (name, type name) pairs, or from ``"a bigint, b decimal(15,2)"``."""
    if isinstance(columns, str):
        columns = [tuple(part.strip().split(" ", 1)) for part in _split_columns(columns)]
    return T.StructType([T.StructField(c, data_type(t)) for c, t in columns])


def _split_columns(text: str) -> list[str]:
    parts, depth, current = [], 0, ""
    for ch in text:
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    parts.append(current)
    return [p for p in parts if p.strip()]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()
    byte_limits: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def struct(self) -> T.StructType:
        return struct(self.columns)


# Stored tables: columns with Spark types, required (NOT NULL) columns, foreign
# keys as (column, parent table) and VARCHAR2 byte limits of the text columns.
NGO = TableSpec(
    "ngo",
    (("ngo_id", "bigint"), ("name", "string"), ("address", "string"), ("phone", "string"),
     ("email", "string"), ("mission", "string"), ("founded_date", "timestamp_ntz")),
    required=("name",),
    byte_limits={"name": 200, "address": 300, "phone": 30, "email": 100, "mission": 1000},
)
STAFF = TableSpec(
    "staff",
    (("staff_id", "bigint"), ("ngo_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
     ("role", "string"), ("email", "string"), ("phone", "string"), ("hire_date", "timestamp_ntz"),
     ("salary", "decimal(12,2)")),
    required=("ngo_id", "first_name", "last_name"),
    references=(("ngo_id", "ngo"),),
    byte_limits={"first_name": 50, "last_name": 50, "role": 50, "email": 100, "phone": 30},
)
VOLUNTEER = TableSpec(
    "volunteer",
    (("volunteer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("phone", "string"),
     ("email", "string"), ("skills", "string"), ("availability", "string"),
     ("registration_date", "timestamp_ntz")),
    required=("first_name", "last_name"),
    byte_limits={"first_name": 50, "last_name": 50, "phone": 30, "email": 100, "skills": 100,
                 "availability": 50},
)
DONOR = TableSpec(
    "donor",
    (("donor_id", "bigint"), ("name", "string"), ("donor_type", "string"), ("phone", "string"),
     ("email", "string"), ("address", "string")),
    required=("name",),
    byte_limits={"name": 100, "donor_type": 30, "phone": 30, "email": 100, "address": 300},
)
PROJECTS = TableSpec(
    "projects",
    (("project_id", "bigint"), ("ngo_id", "bigint"), ("staff_id", "bigint"), ("name", "string"),
     ("description", "string"), ("start_date", "timestamp_ntz"), ("end_date", "timestamp_ntz"),
     ("budget", "decimal(15,2)")),
    required=("ngo_id", "staff_id", "name"),
    references=(("ngo_id", "ngo"), ("staff_id", "staff")),
    byte_limits={"name": 200, "description": 1000},
)
DONATION = TableSpec(
    "donation",
    (("donation_id", "bigint"), ("donor_id", "bigint"), ("project_id", "bigint"),
     ("donation_date", "timestamp_ntz"), ("amount", "decimal(15,2)"), ("payment_method", "string"),
     ("status", "string"), ("donation_comment", "string")),
    required=("donor_id", "project_id"),
    references=(("donor_id", "donor"), ("project_id", "projects")),
    byte_limits={"payment_method": 30, "status": 20, "donation_comment": 300},
)
EVENTS = TableSpec(
    "ngo_events",
    (("event_id", "bigint"), ("project_id", "bigint"), ("name", "string"), ("event_date", "timestamp_ntz"),
     ("location", "string"), ("description", "string")),
    required=("project_id", "name"),
    references=(("project_id", "projects"),),
    byte_limits={"name": 200, "location": 200, "description": 500},
)
TASKS = TableSpec(
    "event_tasks",
    (("task_id", "bigint"), ("event_id", "bigint"), ("task_name", "string"), ("description", "string"),
     ("priority", "string"), ("status", "string")),
    required=("event_id", "task_name"),
    references=(("event_id", "ngo_events"),),
    byte_limits={"task_name": 200, "description": 500, "priority": 20, "status": 30},
)
SIGNUPS = TableSpec(
    "event_volunteers",
    (("ev_id", "bigint"), ("event_id", "bigint"), ("volunteer_id", "bigint"),
     ("participation_status", "string"), ("hours_volunteered", "decimal(6,2)")),
    required=("event_id", "volunteer_id"),
    references=(("event_id", "ngo_events"), ("volunteer_id", "volunteer")),
    byte_limits={"participation_status": 30},
)
EXPENSES = TableSpec(
    "expenses",
    (("expense_id", "bigint"), ("project_id", "bigint"), ("staff_id", "bigint"), ("amount", "decimal(15,2)"),
     ("expense_date", "timestamp_ntz"), ("category", "string"), ("description", "string")),
    required=("project_id", "staff_id"),
    references=(("project_id", "projects"), ("staff_id", "staff")),
    byte_limits={"category": 50, "description": 300},
)

STORED_TABLES: tuple[TableSpec, ...] = (
    NGO, STAFF, VOLUNTEER, DONOR, PROJECTS, DONATION, EVENTS, TASKS, SIGNUPS, EXPENSES,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in STORED_TABLES}

# Incoming batches, in arrival order (seq).
DONATION_INTAKE_SCHEMA = struct(
    "seq bigint, received_at timestamp_ntz, donation_id string, donor_id string, project_id string, "
    "donation_date string, amount string, payment_method string, status string, donation_comment string"
)
SIGNUP_REQUESTS_SCHEMA = struct(
    "seq bigint, received_at timestamp_ntz, event_id bigint, volunteer_id bigint, "
    "hours_volunteered decimal(6,2), hours_given boolean"
)

# How many volunteers the planners want at an event.
EVENT_PLANS_SCHEMA = struct("event_id bigint, planned_volunteers bigint")
