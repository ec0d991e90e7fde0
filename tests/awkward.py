"""Generate a small synthetic test dataset with deliberately corrupted records.

Values have low cardinality and timestamps are coarse-grained, so ties, duplicate keys, exact
boundary values and nulls occur frequently.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from commitlake.schemas import (
    DELIVERED_EVENT_SCHEMA,
    DUMP_LINE_SCHEMA,
    LABEL_SCHEMA,
    LISTING_SCHEMA,
    RUN_SCHEMA,
    SILVER_COMMIT_SCHEMA,
)
from tests import building
from tests.building import at

HOUR = dt.timedelta(hours=1)
HOT_REPO = "hot/repo"
EDGE_CASE_REPOS = (None, "", "slashless", "a/b/c", "Hot/Repo", "é/𝔘", "é/￮", "/x")
AUTHOR_NAMES = (
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "Юля",
    "",
    "unknown",
    "Root",
    "\tAnn",
)
BOT_NAMES = ("Abbott", "ci[BOT]", "GitHub Actions")
REFS = (
    "main",
    "main",
    "master",
    "Main",
    "dev",
    "fix/1",
    "unknown",
    "refs/tags/v1",
    "refs/tags/v2",
)
NULLABLE_COLUMNS = (
    "event_id",
    "created_at",
    "actor_id",
    "actor_login",
    "repo_owner",
    "year",
    "month",
)
EVENT_TYPES = ("PushEvent", "CreateEvent", "DeleteEvent", "pushevent")
REF_PREFIXES = ("refs/heads/",) * 5 + ("refs/tags/", "")
MALFORMED_PAYLOADS = ({}, {"commits": "none"}, {"commits": 3}, {"ref": 5})
BAD_TIMESTAMPS = (None, "", "soon", "2025-02-30T10:00:00Z", "2025-01-29T10:00:00+05:30")
BAD_LINES = (
    "",
    " \t",
    "not json",
    "[]",
    "[{}]",
    "null",
    "7",
    "{}",
    '{"id":"1"} x',
    '{"type":"Pu',
)


def write_dataset(output_dir: Path, seed: int = 1) -> Path:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    hours = [at("2025-01-31 18:00") + step * HOUR for step in range(10)]
    run_starts = [hour + rng.choice((2, 3, 3.5)) * HOUR for hour in hours] + [
        hours[0],
        hours[-1],
    ]
    delays = (None, HOUR, HOUR, 2 * HOUR, 5 * HOUR)
    tables = {
        "silver_commits": (_generate_commits(rng), SILVER_COMMIT_SCHEMA),
        "bronze_events": (
            _generate_events(rng, "2025-01-24 22:00", "2025-01-28 22:00"),
            DELIVERED_EVENT_SCHEMA,
        ),
        "dump_lines": (_generate_dump_lines(rng, hours), DUMP_LINE_SCHEMA),
        "source_hours": (
            [
                (hour, (delay := rng.choice(delays)) and hour + delay)
                for hour in hours[1:]
            ],
            LISTING_SCHEMA,
        ),
        "ingest_runs": (list(enumerate(run_starts)), RUN_SCHEMA),
        "account_labels": (
            [
                (actor, actor % 3 == 0, dt.date(2025, 1 + actor % 2, 1))
                for actor in range(5, 50)
            ],
            LABEL_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            building.make_arrow_table(rows, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _random_repo(rng: random.Random) -> str | None:
    regular_repo = f"org{rng.randrange(3)}/r{rng.randrange(12)}"
    return rng.choices(
        (HOT_REPO, rng.choice(EDGE_CASE_REPOS), regular_repo), (3, 2, 4)
    )[0]


def _random_author(rng: random.Random) -> tuple[str, str]:
    name = rng.choice(AUTHOR_NAMES + BOT_NAMES)
    shared_email = rng.choice(("unknown", "", "root", "ann", "x-action@github.com"))
    return name, shared_email if rng.random() < 0.03 else f"{name.lower()}@mail.example"


def _random_sha(rng: random.Random, repo: str | None) -> str:
    is_shared = rng.random() < 0.04
    return f"{rng.randrange(30):040x}" if is_shared else f"{repo}{rng.randrange(9)}"


def _generate_commits(rng: random.Random) -> list[dict]:
    days = (
        "2024-01-30",
        "2024-11-10",
        "2024-11-30",
        "2024-12-16",
        "2024-12-23",
        "2025-01-06",
    )
    rows = []
    for _ in range(900):
        offset = dt.timedelta(
            days=rng.choice((0, 0, 1, 7, 18)), hours=rng.choice((0, 12, 23))
        )
        repo, (name, email) = _random_repo(rng), _random_author(rng)
        message = rng.choice(("No message", "", "fix", "x" * rng.randrange(40)))
        row = building.commit(
            at(rng.choice(days)) + offset,
            event_id=rng.randrange(700),
            actor_id=rng.randrange(40),
            actor_login=rng.choices(("ann", "ci[bot]", "ci[BOT]"), (200, 1, 5))[0],
            repo_name=repo,
            repo_owner=repo and repo.split("/")[0],
            ref=rng.choice(REFS),
            head_sha=rng.choice(("unknown", *"abcd")),
            before_sha=rng.choice(("unknown", *"abcde")),
            commit_sha=_random_sha(rng, repo),
            author_name=name,
            author_email=email,
            commit_message=message,
            commit_message_length=len(message),
        )
        rows.append(
            row | {column: None for column in NULLABLE_COLUMNS if rng.random() < 0.01}
        )
    return rows + rng.choices(rows, k=100)


def _random_timestamp_string(rng: random.Random, start: str) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(BAD_TIMESTAMPS)
    timestamp = at(start) + dt.timedelta(
        minutes=30 * rng.randrange(10), seconds=rng.randrange(2)
    )
    tz_suffix, offset_hours = rng.choice(
        (("Z", 0), ("Z", 0), ("-08", -8), ("+0530", 5.5))
    )
    return f"{timestamp + offset_hours * HOUR:%Y-%m-%dT%H:%M:%S}{tz_suffix}"


def _generate_events(rng: random.Random, *start_times: str) -> list[dict]:
    events = []
    for _ in range(500):
        event_type = rng.choices(EVENT_TYPES, (12, 4, 2, 1))[0]
        prefix = rng.choice(REF_PREFIXES) if event_type == "PushEvent" else ""
        start, repo = rng.choice(start_times), _random_repo(rng)
        commits = [
            building.make_payload_commit(
                f"{repo}{rng.randrange(9)}", *_random_author(rng), message=message
            )
            for message in rng.sample((None, " fix\n", "😀 ", ""), rng.randrange(4))
        ]
        event = building.push(
            prefix + rng.choice(("main", "dev", "refs/heads/dev")),
            repo and rng.choice((repo, f" {repo} ")),
            commits=commits
            + rng.choice(([], [], [], [None], [{"sha": None}], [{"sha": "bare"}])),
            id=rng.choices(
                (str(rng.randrange(700)), "", "evt-1", "9" * 20), (30, 1, 1, 1)
            )[0],
            type=event_type,
            actor={"id": rng.randrange(12), "login": " ann "},
            created_at=_random_timestamp_string(rng, start),
            dump_hour=at(start) + rng.randrange(8) * HOUR,
        )
        event["repo"]["id"] = str(rng.randrange(4))
        nullable_fields = ("id", "type", "actor", "repo", "payload")
        events.append(
            event | {field: None for field in nullable_fields if rng.random() < 0.02}
        )
    conflicting_duplicates = [
        e | {"created_at": _random_timestamp_string(rng, start_times[0])}
        for e in rng.choices(events, k=100)
    ]
    return events + conflicting_duplicates + rng.choices(events, k=50)


def _generate_dump_lines(rng: random.Random, hours: list[dt.datetime]) -> list[tuple]:
    lines = list(BAD_LINES)
    for event in _generate_events(rng, "2025-01-31 21:00"):
        extra_fields = {
            "push_id": rng.choice((1, 2, 3, None, "4", 5.5)),
            "size": rng.randrange(9),
        }
        malformed_fields = rng.choices(MALFORMED_PAYLOADS, (30, 1, 1, 1))[0]
        document = {key: value for key, value in event.items() if key != "dump_hour"}
        document["payload"] = (
            event["payload"] and event["payload"] | extra_fields | malformed_fields
        )
        lines.append(
            json.dumps(document | {"public": True}, ensure_ascii=rng.random() < 0.5)
        )
    return [
        (line_id, rng.choice(hours[:-1]), line) for line_id, line in enumerate(lines)
    ]
