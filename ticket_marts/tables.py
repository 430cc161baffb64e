"""Definitions of the five helpdesk entities and the schemas of their warehouse tables.

All business columns are nullable, including keys, and no table enforces uniqueness: invalid
records are retained so that the data quality checks can count them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ColumnTypes = Mapping[str, str]


def to_ddl(column_types: ColumnTypes) -> str:
    """Format column types as a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def select_types(column_types: ColumnTypes, *names: str) -> dict[str, str]:
    """Select the named columns and their types from a schema, in the order given."""
    return {name: column_types[name] for name in names}


# Lineage metadata for a raw row.
LINEAGE_TYPES = {"ingestion_ts": "timestamp_ntz", "source_file": "string"}
# Ingestion order of raw rows. For each key, the highest (load_id, row_seq) is the latest version.
ARRIVAL_TYPES = {"load_id": "bigint", "row_seq": "bigint"}
# Validation result for one source file or API response.
LOAD_RESULT_TYPES = {
    "load_id": "bigint",
    **LINEAGE_TYPES,
    "accepted": "boolean",
    "row_count": "bigint",
    "reason": "string",
}


@dataclass(frozen=True)
class Table:
    """A warehouse table, defined by its layer, name and schema.

    `bucketed_by` names a unique column used for bucketing, so joins and aggregations on it avoid a shuffle.
    """

    layer: str
    name: str
    types: ColumnTypes = field(compare=False, repr=False)
    bucketed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type ingested from the helpdesk. Each raw row is one version of a record."""

    name: str
    key: str
    types: ColumnTypes
    clean_types: ColumnTypes
    inbox: str
    file_format: str
    bucketed: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def raw(self) -> Table:
        """The append-only raw table containing every ingested record version."""
        return Table("raw", self.name, {**self.types, **LINEAGE_TYPES, **ARRIVAL_TYPES})

    @property
    def clean(self) -> Table:
        """The staging table containing the latest cleaned record for each key."""
        bucket_column = self.key if self.bucketed else None
        return Table(
            "staging", f"{self.name}_clean", self.clean_types, bucketed_by=bucket_column
        )

    @property
    def ledger(self) -> Table:
        """The audit table of accepted and rejected loads."""
        return Table("meta", f"{self.name}_deliveries", LOAD_RESULT_TYPES)

    @property
    def register(self) -> Table:
        """The table mapping each file or request to its load ID and any label validation error."""
        column_types = {"identity": "string", "load_id": "bigint", "fault": "string"}
        return Table("meta", f"{self.name}_load_ids", column_types)

    @property
    def view(self) -> str:
        """The name of the view that exposes the staging table in the mart layer."""
        return f"stg_{self.name}"


_TICKET_EVENT_TYPES = {
    "ticket_id": "string",
    "customer_id": "string",
    "department_id": "string",
    "agent_id": "string",
    "created_at": "timestamp_ntz",
    "first_response_at": "timestamp_ntz",
    "resolved_at": "timestamp_ntz",
}
_TICKET_LABEL_TYPES = {
    "priority": "string",
    "status": "string",
    "channel": "string",
    "issue_type": "string",
}
_TICKET_OUTCOME_TYPES = {
    "first_response_minutes": "decimal(12,2)",
    "resolution_minutes": "decimal(12,2)",
    "sla_target_hours": "int",
    "sla_breached_flag": "int",
}
_AGENT_TYPES = {
    "agent_id": "string",
    "agent_name": "string",
    "team_name": "string",
    "manager_name": "string",
    "location": "string",
    "active_flag": "boolean",
    "hire_date": "date",
}
_DEPARTMENT_TYPES = {
    "department_id": "string",
    "department_name": "string",
    "sla_hours": "int",
}
_CALENDAR_KEY_TYPES = {"calendar_date": "date"}
_DAY_FLAG_TYPES = {
    "is_weekend": "boolean",
    "is_holiday": "boolean",
    "holiday_name": "string",
}
_DATE_PART_TYPES = {"day_of_week": "string", "month_num": "int", "year_num": "int"}
_BUSINESS_DAY_TYPES = {"business_day_flag": "boolean"}
_FEEDBACK_TYPES = {"customer_rating": "int", "feedback_sentiment": "string"}
_SURVEY_TYPES = {
    "survey_id": "string",
    "ticket_id": "string",
    **_FEEDBACK_TYPES,
    "submitted_at": "timestamp_ntz",
}

TICKETS = Entity(
    name="tickets",
    key="ticket_id",
    types=_TICKET_EVENT_TYPES | _TICKET_LABEL_TYPES,
    clean_types=_TICKET_EVENT_TYPES | _TICKET_LABEL_TYPES | _TICKET_OUTCOME_TYPES,
    inbox="ticket_files",
    file_format="csv",
    bucketed=True,
)
AGENTS = Entity(
    name="agents",
    key="agent_id",
    types=_AGENT_TYPES,
    clean_types=_AGENT_TYPES | LINEAGE_TYPES,
    inbox="agent_workbooks",
    file_format="xlsx",
)
DEPARTMENTS = Entity(
    name="departments",
    key="department_id",
    types=_DEPARTMENT_TYPES,
    clean_types=_DEPARTMENT_TYPES | LINEAGE_TYPES,
    inbox="department_files",
    file_format="csv",
)
CALENDAR = Entity(
    name="calendar",
    key="calendar_date",
    types=_CALENDAR_KEY_TYPES | _DAY_FLAG_TYPES,
    clean_types=_CALENDAR_KEY_TYPES
    | _DAY_FLAG_TYPES
    | _DATE_PART_TYPES
    | _BUSINESS_DAY_TYPES
    | LINEAGE_TYPES,
    inbox="calendar_files",
    file_format="csv",
)
SURVEYS = Entity(
    name="surveys",
    key="survey_id",
    types=_SURVEY_TYPES,
    clean_types=_SURVEY_TYPES | LINEAGE_TYPES,
    inbox="survey_fetches",
    file_format="json",
)
ENTITIES = (TICKETS, AGENTS, DEPARTMENTS, CALENDAR, SURVEYS)

DIM_AGENTS = Table("mart", "dim_agents", _AGENT_TYPES)
DIM_DEPARTMENTS = Table("mart", "dim_departments", _DEPARTMENT_TYPES)
DIM_CALENDAR = Table(
    "mart",
    "dim_calendar",
    _CALENDAR_KEY_TYPES | _DATE_PART_TYPES | _DAY_FLAG_TYPES | _BUSINESS_DAY_TYPES,
)
FACT_TICKETS = Table(
    "mart",
    "fact_tickets",
    {
        **_TICKET_EVENT_TYPES,
        "created_date": "date",
        "resolved_date": "date",
        **_TICKET_LABEL_TYPES,
        **_TICKET_OUTCOME_TYPES,
        **_FEEDBACK_TYPES,
    },
    bucketed_by=TICKETS.key,
)
SUPPORT_DAILY = Table(
    "mart",
    "fct_support_daily",
    {
        "support_date": "date",
        "tickets_created": "bigint",
        "tickets_resolved": "bigint",
        "open_backlog": "bigint",
        "avg_first_response_minutes": "double",
        "avg_resolution_minutes": "double",
        "sla_breach_count": "bigint",
        "avg_customer_rating": "double",
    },
)
DIMENSIONS = {AGENTS: DIM_AGENTS, DEPARTMENTS: DIM_DEPARTMENTS, CALENDAR: DIM_CALENDAR}
MART_TABLES = (*DIMENSIONS.values(), FACT_TICKETS, SUPPORT_DAILY)

QUALITY_REPORT = Table(
    "meta", "quality_report", {"check_name": "string", "violations": "bigint"}
)
SCHEMA_TEST_REPORT = Table(
    "meta",
    "schema_test_report",
    {
        "model": "string",
        "column_name": "string",
        "test_name": "string",
        "violations": "bigint",
        "passed": "boolean",
    },
)
RUN_LOG = Table(
    "meta",
    "run_log",
    {
        "entry_id": "bigint",
        "run_id": "bigint",
        "pipeline_name": "string",
        "status": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "message": "string",
    },
)
SURVEY_REPLIES = Table(
    "meta",
    "survey_replies",
    {
        "load_id": "bigint",
        "received_at": "timestamp_ntz",
        "url": "string",
        "http_status": "int",
        "body": "string",
        "fault": "string",
    },
)

HOLIDAYS_SCHEMA = {"holiday_date": "date", "holiday_name": "string"}
RESPONSE_TARGETS_SCHEMA = {
    "department_id": "string",
    "response_target_minutes": "int",
    **ARRIVAL_TYPES,
}
