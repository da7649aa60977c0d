"""A small helpdesk dataset of edge cases. All data, including the malformed JSON, is synthetic.

Timestamps come from a small set of values, so ties and exact boundary matches are common. Keys are
skewed: one ticket, assignee, requester and organization each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import (
    DURATION_MULTIPLES,
    TIER_FIELD,
    audience,
    page,
    write_helpdesk,
)

BOT, BUSY_TICKET = 1, 7
DAYS = [
    "2023-09-30",
    "2023-11-05",
    "2023-12-31",
    "2024-01-15",
    "2024-01-20",
    "2024-01-22",
]
DAYS += ["2024-01-24", "2024-01-27", "2024-01-29", "2024-02-01", "2024-03-10"]
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 5, 30, 60, 150, 540, 1020)
]
OFFSETS += [timedelta(microseconds=1), timedelta(microseconds=-1)]
INVALID_TIMESTAMPS = [None, "", "soon", "2024-13-40T25:61:00Z"]
STATUSES = ["solved", "closed", "open", "pending"] * 3 + [
    "solved",
    "new",
    "new",
    "hold",
]
STATUSES += ["deleted", None, "", "Solved", "open "]
NAMES = [
    "Ann",
    "Ann",
    "Bo",
    "bot",
    "Bot",
    None,
    "",
    " Ann",
    "A & <B>",
    'say "hi",\r\nok\\',
]
NAMES += ["Zoë", "Zoë", "\U0001f600", "～"]
RATINGS = [
    {"score": score}
    for score in ("good", "good", "bad", "bad", "offered", "Good", 5, None)
]
RATINGS += ["good", {}, [{"score": "bad"}], {"comment": 'a "quote"', "score": "bad"}]
FIELDS = [
    [{"id": TIER_FIELD, "value": tier}]
    for tier in ("enterprise", "teams", "pro", "", 7)
]
FIELDS += [
    {"id": TIER_FIELD, "value": "teams"},
    [
        7,
        "x",
        None,
        [],
        {"id": TIER_FIELD, "value": "enterprise"},
        {"id": 2, "value": ["a", 1]},
    ],
    [
        {"id": TIER_FIELD, "value": None},
        {"id": TIER_FIELD, "value": "teams"},
        {"id": -3},
    ],
    [
        {"id": str(TIER_FIELD), "value": "teams"},
        {"id": 4, "value": {"z": True, "a": "é"}},
    ],
    [
        {"id": 2**63, "value": 1},
        {"id": 1.5, "value": 1},
        {"id": 5, "value": "null"},
        '{"id":6}',
    ],
    "unset",
    [],
]
DURATIONS = [
    {"calendar": 9, "business": minutes} for minutes in (0, 15, 60, 61, 240, 1441, 7.5)
]
DURATIONS += [
    {"business": 480, "calendar": None},
    {"business": "5"},
    {"business": None},
    90,
    [{}],
]


def write_edge_case_helpdesk(output_dir, seed=0):
    """Generate a helpdesk dataset from `seed`, write it, and return its directory."""
    generator = _HelpdeskGenerator(seed)
    return write_helpdesk(
        output_dir,
        tickets=generator.log(generator.ticket, 1500),
        metric_sets=generator.log(generator.metric_set, 900),
        users=generator.log(generator.user, 90),
        pages=[generator.page(page_no) for page_no in range(1, 240, 3)],
        contact_lists=[
            audience(
                "support-weekly",
                ["b@example.com", None, " A@example.com", "b@example.com"],
            ),
            audience("no-list", None, 1),
            audience("empty-list", [], 1),
            {"audience_id": "null-contact", "organization_id": 2, "data": [None]},
            audience("no-tickets", ["z@example.com"], 99),
            *(
                audience(f"list-{n}", [f"{n}@example.com"], max(1, n - 20))
                for n in range(26)
            ),
        ],
    )


class _HelpdeskGenerator:
    def __init__(self, seed):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def often(self, hot_key, other_keys):
        return self.pick([hot_key, self.pick(other_keys), self.pick(other_keys)])

    def rarely(self, default, rare_value=None):
        return rare_value if self._random.random() < 0.06 else default

    def moment(self):
        return datetime.fromisoformat(self.pick(DAYS)) + self.pick(OFFSETS)

    def ticket(self):
        key = self.often(BUSY_TICKET, range(1, 300))
        return {
            "id": key,
            "created_at": self.rarely(self.moment()),
            "updated_at": self.rarely(self.moment()),
            "status": self.pick(STATUSES),
            "assignee_id": self.often(BOT, [None, None, *range(2, 20)]),
            "requester_id": self.often(2, [None, *range(10, 90)]),
            "organization_id": self.often(1, [None, *range(2, 8)]),
            "group_id": self.pick([None, 1, 1, 2, 3]),
            "priority": self.pick([None, "low", "high"]),
            "channel": self.pick([None, "web", "Web", "chat"]),
            "problem_id": self.rarely(self.rarely(None, 200), self.pick(range(1, 320))),
            "followup_of": self.pick(
                [None, None, key - 1, key - 1, key - 1, key, key + 1]
            ),
            "tags": self.pick(
                [None, [], ["a", "a", None], ["", "A", 'q"\\'], ["a", "b,c"]]
            ),
            "satisfaction_rating": self.pick(RATINGS),
            "custom_fields": self.pick(FIELDS),
            "subject": "private words",
        }

    def metric_set(self):
        solved_at = self.moment().isoformat() + self.pick(
            ["Z", "Z", "+02:00", "-08:00"]
        )
        return {
            "id": self.pick(range(10**6)),
            "ticket_id": self.often(BUSY_TICKET, range(1, 320)),
            "updated_at": self.rarely(self.moment()),
            "solved_at": self.rarely(solved_at, self.pick(INVALID_TIMESTAMPS)),
            "replies": self.pick([None, 0, 1, 1, 2]),
            **{
                f"{name}_time_in_minutes": self.pick(DURATIONS)
                for name in DURATION_MULTIPLES
            },
        }

    def user(self):
        key = self.often(BOT, range(2, 18))
        name = "Bot" if key == BOT else self.pick(NAMES)
        return {"id": key, "updated_at": self.rarely(self.moment()), "name": name}

    def log(self, make_record, num_records):
        rows = [
            {name: self.stored(name, value) for name, value in make_record().items()}
            | {"seq": 3 * i, "fetched_at": self.moment()}
            for i in range(num_records)
        ]
        rows += self._random.sample(rows, num_records // 10) + rows[:1] * 30
        self._random.shuffle(rows)
        return rows

    def stored(self, name, value):
        if not name.endswith(("_rating", "_fields", "_minutes")):
            return value
        text = json.dumps(
            value, separators=self.pick([(",", ":"), (",", ":"), (", ", ": ")])
        )
        return self.rarely(
            text, self.pick([None, "", text[:-1], text + "]", text + text])
        )

    def page(self, page_no):
        def make_batch(make_record):
            return [
                self.delivered(make_record()) for _ in range(self.pick([0, 4, 12, 20]))
            ]

        def pick_url():
            return self.often("link-0", [f"link-{n}" for n in range(1, 25)])

        response = {
            "tickets": self.rarely(
                make_batch(self.ticket), self.pick([None, {}, "none"])
            ),
            "users": self.rarely(make_batch(self.user), self.pick([None, {"id": 1}])),
            "metric_sets": self.rarely(make_batch(self.metric_set)),
            "next_page": self.rarely(pick_url(), self.pick([None, "", 5])),
        }
        indent = self.rarely(None, 1)
        body = json.dumps(
            response, default=lambda ts: ts.isoformat() + "Z", indent=indent
        )
        corrupt = self.pick(
            [None, "", body[:-9], f"[{body}]", body + body, "<html>down</html>"]
        )
        status = self.pick([200] * 8 + [429, 503])
        return page(
            page_no,
            self.rarely(self.rarely(body, corrupt), corrupt),
            status,
            pick_url(),
        )

    def delivered(self, record):
        partial = {name: value for name, value in record.items() if self.rarely(True)}
        return self.rarely(
            partial, self.pick([None, 7, [], {}, partial | {"updated_at": "later"}])
        )
