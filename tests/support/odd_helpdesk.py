"""Generate helpdesk test data with frequent data quality issues. All values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.frames import write_table
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    HOLIDAYS_SCHEMA,
    RESPONSE_TARGETS_SCHEMA,
    RUN_LOG,
    SURVEYS,
    TICKETS,
    Entity,
)

_START = datetime(2025, 2, 10)
# In New York, DST makes the first timestamp nonexistent and the second ambiguous.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2026, 1, 1),
]
_DELAYS = [
    *(timedelta(hours=hours) for hours in (-30, -1, 0, 1, 8, 24, 48, 168, 900)),
    timedelta(hours=24, microseconds=1),
    timedelta(seconds=60.3),
]


class _HistoryGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a nullable, skewed key. Suffix 0 is drawn more than a third of the time."""
        suffix = 0 if self.random.random() < 0.4 else self.random.randrange(cardinality)
        return self.one_of(f"{prefix}{suffix}")

    def time(self) -> datetime | None:
        if self.random.random() < 0.06:
            return self.random.choice(_EDGE_CASE_TIMESTAMPS)
        return self.one_of(_START + timedelta(hours=8 * self.random.randrange(160)))

    def after(self, timestamp: datetime | None) -> datetime | None:
        return self.one_of((timestamp or _START) + self.random.choice(_DELAYS))

    def ticket(self) -> Sequence:
        created_at = self.time()
        return (
            self.key("T", 400),
            self.one_of(self.key("C", 30), self.key("C", 30), ""),
            self.one_of(*(self.key("D", 8) for _ in range(9)), "d1", "D1 ", ""),
            self.key("A", 40),
            created_at,
            self.after(created_at),
            self.one_of(self.after(created_at), self.after(created_at), None),
            self.one_of("low", " Low\t", "\xa0HIGH\n", "élevée", "緊急", "", "\u3000"),
            self.one_of("open", "Open ", "closed", "pending", "unknown"),
            self.one_of("mail", "Mail", "chat", ""),
            self.one_of(
                "login", "login", "login", "login", "Login", "long text " * 900
            ),
        )

    def survey(self) -> Sequence:
        sentiment = self.one_of(
            "positive", " Negative\n", "neutral", " ", "🙂", "\uff4f\uff4b"
        )
        rating = self.one_of(0, 1, 2, 3, 4, 5, 5, 6)
        return self.key("S", 400), self.key("T", 450), rating, sentiment, self.time()

    def agent(self) -> Sequence:
        return (
            self.key("A", 34),
            self.one_of(*(f"Name {n}" for n in range(25))),
            self.key("Name ", 28),
            self.one_of("Tier 1", " tier 1\t", "Night  Desk", "Équipe Sud", ""),
            "North",
            self.one_of(True, True, False),
            date(2020, 1, 1),
        )

    def department(self) -> Sequence:
        sla_hours = self.one_of(-1, 0, 8, 24, 24, 48)
        return (
            self.one_of(*(f"D{n}" for n in range(7))),
            self.one_of("Sales", "Care"),
            sla_hours,
        )

    def day(self) -> Sequence:
        calendar_date = self.one_of(
            _START.date() + timedelta(self.random.randrange(3, 56))
        )
        is_outlier = self.random.random() < 0.02
        flags = self.one_of(True, False, False), self.one_of(True, False, False, False)
        return (
            date(2019, 5, 5) if is_outlier else calendar_date,
            *flags,
            self.one_of("Fair"),
        )

    def run_entry(self, entry_id: int) -> Sequence:
        run_id = self.one_of(*range(60))
        job = self.one_of("daily", "Daily")
        start = self.time()
        status = self.one_of("running", " Running\n", "success", "FAILED ", "odd")
        return (
            entry_id,
            run_id,
            job,
            status,
            start,
            self.after(start),
            self.one_of("", "two\nlines"),
        )

    def history(
        self, entity: Entity, make_record: Callable[[], Sequence], count: int
    ) -> list[dict]:
        """Generate raw rows with out-of-order loads and duplicates from resends and retries."""
        load_times = [
            _START + timedelta(hours=8 * self.random.randrange(151)) for _ in range(30)
        ]
        load_times += [
            datetime(2025, 3, 31),
            datetime(2025, 3, 30),
            datetime(2025, 4, 1, 0, 10),
        ]
        rows, record = [], make_record()
        for row_seq in range(1, count + 1):
            load_idx = self.random.randrange(len(load_times))
            record = record if self.random.random() < 0.1 else make_record()
            values = (
                *record,
                load_times[load_idx],
                f"file{load_idx}",
                2**40 + load_idx,
                row_seq * 997,
            )
            rows += [dict(zip(entity.raw.types, values))] * self.random.choice(
                [1] * 9 + [3]
            )
        self.random.shuffle(rows)
        return rows


def generate_edge_case_history(seed: int = 7) -> dict[Entity, list[dict]]:
    """Generate raw rows for each entity, in random order."""
    generator = _HistoryGenerator(seed)
    specs = {
        TICKETS: (generator.ticket, 1200),
        SURVEYS: (generator.survey, 700),
        AGENTS: (generator.agent, 200),
        DEPARTMENTS: (generator.department, 60),
        CALENDAR: (generator.day, 120),
    }
    return {entity: generator.history(entity, *spec) for entity, spec in specs.items()}


def write_helpdesk(data_dir: Path, history: dict[Entity, list[dict]]) -> str:
    """Write the raw tables and a holidays table to `data_dir`, and return its path."""
    for entity, rows in history.items():
        write_table(data_dir / f"raw_{entity.name}.parquet", entity.raw.types, rows)
    holidays = [
        ("2025-03-01", 'Fair, "observed"'),
        ("2024-12-01", " Start"),
        ("2024-03-03", "Old"),
    ]
    write_table(data_dir / "holidays.parquet", HOLIDAYS_SCHEMA, holidays)
    return str(data_dir)


def write_edge_case_helpdesk(data_dir: Path) -> str:
    """Write the edge-case history and its auxiliary tables.

    Many rerouted ticket versions tie with versions from the nightly loads.
    """
    generator = _HistoryGenerator(8)
    rerouted_rows = generator.history(TICKETS, generator.ticket, 1200)
    write_table(data_dir / "rerouted_tickets.parquet", TICKETS.raw.types, rerouted_rows)
    department_rows = generator.history(DEPARTMENTS, generator.department, 60)
    targets = [
        {**row, "response_target_minutes": generator.one_of(-60, 60, 1440)}
        for row in department_rows
    ]
    write_table(data_dir / "response_targets.parquet", RESPONSE_TARGETS_SCHEMA, targets)
    entries = list(map(generator.run_entry, range(150)))
    write_table(
        data_dir / "run_log.parquet", RUN_LOG.types, entries[::-1] + entries[::7]
    )
    return write_helpdesk(data_dir, generate_edge_case_history())
