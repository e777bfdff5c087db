"""Generate small random tables with many edge cases. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import DAY, HOUR, MINUTE, at

NAMES = [
    *(
        "Ana",
        "ana",
        " Ana ",
        "",
        "Total",
        "0",
        "null",
        "Zoë Weiß",
        "🚀 launch",
        "ｚ wide",
        "#1",
        "\\N",
    ),
    *(
        'say "hi", twice',
        "a/b=c%20",
        "two\nlines",
        "dos\r\nlines",
        "cr\ronly",
        "back\\",
        "..",
        '""',
        "long " * 70,
    ),
    None,
]
TEAMS = ["T1", "T2", "T 3/é", ""]
USERS = [1, 2, 3, 4, 5, -6, 0, 2**62 + 1, 2**62 + 2, None]
TASKS = [f"t{n}" for n in range(22)] + ["", "T1", "a b/ç+"]
ZONES = ["America/Sao_Paulo"] * 5 + [
    "UTC",
    "Asia/Kathmandu",
    "America/Havana",
    "Pacific/Chatham",
    "utc",
    "",
    None,
]
BOUNDARY_TIMESTAMPS = [
    at(f"{day} 00:00")
    for day in (
        "2018-10-01",
        "2018-10-29",
        "2018-11-01",
        "2018-11-04",
        "2018-11-05",
        "2019-02-17",
        "2019-03-01",
    )
]
MALFORMED_NUMBERS = [
    None,
    "",
    "abc",
    "1.5",
    " 5",
    "+5",
    "5\n",
    "١٢",
    "12345678901234",
    "-",
    "1e3",
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    '"text"',
    '{"err": "made up"}',
    '{"data": {}, "teams": 3}',
]


class _RowGenerator(random.Random):
    def sometimes(self, probability, alternatives, default):
        return self.choice(alternatives) if self.random() < probability else default

    def user_id(self):
        return self.sometimes(0.65, USERS, 1)

    def user(self):
        user_id = self.user_id()
        return {
            "id": user_id,
            "username": self.sometimes(0.3, NAMES, NAMES[USERS.index(user_id)]),
        }

    def instant(self):
        days = self.randrange(0, 160, 8)
        microseconds = self.choice([0, 0, 1, 999])
        return datetime(2018, 10, 4, 3, tzinfo=UTC) + timedelta(
            days=days, microseconds=microseconds
        )

    def start(self):
        boundary_offset = self.choice(
            [-HOUR - 1000, -HOUR - 999, -HOUR, -1000, -999, -1, 0, 1]
        )
        offset = self.sometimes(
            0.3, [boundary_offset], self.randrange(-200, 200) * 30 * MINUTE
        )
        return self.sometimes(
            0.02, [1541300400, -5, 0], self.choice(BOUNDARY_TIMESTAMPS) + offset
        )

    def element(self):
        start = self.start()
        duration = self.sometimes(
            0.2, [0, -HOUR, 1, 3 * DAY, 900_000, -1], self.randrange(1, 8) * 30 * MINUTE
        )
        task = {
            "id": self.sometimes(0.67, TASKS, "t0"),
            "name": self.sometimes(0.4, NAMES, "Design"),
        }
        return {
            "id": f"e{self.randrange(1200)}",
            "task": self.sometimes(
                0.12, ["0", None, {}, {"id": None}, {"id": 7}, []], task
            ),
            "description": self.choice(NAMES),
            "start": self.sometimes(0.04, MALFORMED_NUMBERS, str(start)),
            "end": self.sometimes(
                0.1,
                [*MALFORMED_NUMBERS, str(start - 1), str(start + HOUR)],
                str(start + duration),
            ),
            "duration": self.sometimes(
                0.04, [*MALFORMED_NUMBERS, "007", "-0"], str(duration)
            ),
            "user": self.sometimes(0.03, [None], self.user()),
        }

    def json_text(self, value):
        format_options = self.choice(
            [{"separators": (",", ":")}, {"separators": (",", ":")}, {"indent": 1}, {}]
        )
        return json.dumps(value, ensure_ascii=self.random() < 0.3, **format_options)

    def body(self, value):
        text = self.json_text(value)
        return self.sometimes(
            0.2, [*BAD_BODIES, text[:-1], text + "}", text + text], text
        )

    def status(self):
        return self.sometimes(0.12, [None, 429, 500], 200)

    def time_entry(self, pos):
        item = self.element()
        task = (
            item["task"]
            if item["task"] in ("0", None)
            else self.json_text(item["task"])
        )
        return {
            "entry_pos": pos,
            "team_id": self.sometimes(0.5, TEAMS, "T1"),
            "fetched_at": self.instant(),
            "time_id": item["id"],
            "task": self.sometimes(
                0.03,
                ["", " 0", '"0"', f"{task} x", f"{task}]", "{'id':'t1'}", '{"id":"t1"'],
                task,
            ),
            "time_description": item["description"],
            "time_start": item["start"],
            "time_end": item["end"],
            "time_duration": item["duration"],
            "assignee": item["user"],
        }

    def task(self, key):
        list_idx = self.randrange(14)
        task_list = {
            "id": self.sometimes(0.1, [None], f"l{list_idx}"),
            "name": self.sometimes(0.3, NAMES, NAMES[list_idx]),
        }
        document = {
            "id": self.sometimes(0.25, TASKS, key),
            "name": self.choice(NAMES),
            "parent": self.sometimes(0.7, [*TASKS, "unknown"], None),
            "space": self.sometimes(0.1, [None], {"id": f"s{list_idx // 10}"}),
            "folder": self.sometimes(
                0.2, [None, {"id": None}], {"id": f"f{list_idx % 3}"}
            ),
            "list": self.sometimes(0.1, [None], task_list),
        }
        return self.sometimes(0.1, [{"err": "made up"}, {}], document)

    def task_doc(self, pos, default_documents):
        key = self.choice(list(default_documents))
        document = self.sometimes(0.5, [self.task(key)], default_documents[key])
        columns = {
            f"task_{name}": document.get(name)
            for name in ("id", "name", "space", "folder", "list")
        }
        metadata = {"doc_pos": pos, "task_key": key, "fetched_at": self.instant()}
        return {
            **metadata,
            **columns,
            "parent_id": document.get("parent"),
            "err": document.get("err"),
        }

    def teams(self):
        def make_member():
            email = self.sometimes(
                0.08,
                ["a@x.example", " A@X.example ", "É@x.example", "é@x.example"],
                None,
            )
            user = {**self.user(), "email": self.sometimes(0.3, ["", " "], email)}
            return self.sometimes(0.1, [None, {"user": None}], {"user": user})

        def make_team():
            members = self.sometimes(
                0.1, [None, []], [make_member() for _ in range(self.randrange(1, 6))]
            )
            return self.sometimes(
                0.05,
                [None],
                {"id": self.choice([*TEAMS, "T1", None]), "members": members},
            )

        return self.sometimes(
            0.1, [None, []], [make_team() for _ in range(self.randrange(1, 4))]
        )

    def request(self, request_id):
        valid_dates = [
            "2018-10-29",
            "2018-11-1",
            "2018-11-04",
            "2018-11-4",
            "2019-2-16",
            "2019-02-28",
        ]
        invalid_dates = [
            None,
            "",
            "2019-02-30",
            " 2018-11-01",
            "1999-12-31",
            "2018-11-01\n",
            "2018-11",
            "2018-0-1",
        ]
        start_idx, end_idx = sorted(self.choices(range(len(valid_dates)), k=2))
        return {
            "request_id": request_id,
            "account_id": self.randrange(16),
            "requested_at": self.instant(),
            "start_text": self.sometimes(0.08, invalid_dates, valid_dates[start_idx]),
            "end_text": self.sometimes(0.25, invalid_dates, valid_dates[end_idx]),
            "member_choice": self.sometimes(
                0.5, [None, "1", "2", "02", "3", "0", "-0", "-1", "9", " 1", "all"], ""
            ),
            "time_zone": self.choice(ZONES),
            "lang": self.choice(["pt", "en", "EN", None]),
        }

    def entry_payload(self, run_id):
        from_ms = self.choice(BOUNDARY_TIMESTAMPS[1:4])
        from_ms, to_ms = self.sometimes(
            0.06, [(-(2**63), 2**63 - 1), (9, 1)], (from_ms, from_ms + 3 * DAY - 1000)
        )
        items = [
            self.sometimes(0.03, [None, 5, {}], self.element())
            for _ in range(self.choice([0, 5, 40]))
        ]
        return {
            "run_id": run_id,
            "team_id": self.sometimes(0.3, TEAMS, "T1"),
            "from_ms": from_ms,
            "to_ms": to_ms,
            "assignees": self.choice(["1", "1", "2,1,2", f"-6,{2**62 + 1}", ""]),
            "fetched_at": self.instant(),
            "http_status": self.status(),
            "body": self.body({"data": items}),
        }

    def task_payload(self, run_id):
        documents = {
            key: self.task(key) for key in self.sample(TASKS, self.choice([0, 2, 9]))
        }
        return {
            "run_id": run_id,
            "fetched_at": self.instant(),
            "body": self.body(documents),
        }

    def team_payload(self, response_id):
        metadata = {
            "response_id": response_id,
            "account_id": self.randrange(18),
            "fetched_at": self.instant(),
        }
        return {
            **metadata,
            "http_status": self.status(),
            "body": self.body({"teams": self.teams()}),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables, skewed so one login, one team and one task each have at least a third of entries."""
    generator = _RowGenerator(seed)
    default_documents = {key: generator.task(key) for key in TASKS[:19] + TASKS[22:]}
    requests = [generator.request(n) for n in range(120)]
    return {
        "time_entries": [
            generator.time_entry(pos)
            for pos in generator.sample(range(-50, 5000), 1500)
        ],
        "task_docs": [
            generator.task_doc(pos, default_documents)
            for pos in generator.sample(range(-9, 500), 120)
        ],
        "rosters": [
            {
                "account_id": n,
                "fetched_at": generator.instant(),
                "teams": generator.teams(),
            }
            for n in range(15)
        ],
        "report_requests": requests + generator.choices(requests, k=20),
        "entry_payloads": [generator.entry_payload(n) for n in range(-3, 40)],
        "task_payloads": [generator.task_payload(n) for n in range(-3, 36)],
        "team_payloads": [generator.team_payload(n) for n in range(40)],
    }
