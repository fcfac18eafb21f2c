"""Small versions of the standard tables in which most rows are edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV. Keys are skewed: one user, one ID and
one address each account for about a third of the rows. Timestamps tie, fall on every boundary, and are not
guaranteed to be monotonic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from paysieve import schemas
from paysieve.schemas import FEATURES
from tests.helpers import at, write_table

AMOUNTS = [
    0.0,
    0.01,
    4.99,
    5.0,
    -20.5,
    899.99,
    900.0,
    999.99,
    1000.0,
    1000.01,
    4500.0,
    4500.01,
    9000.0,
    50000.01,
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-03-03 24:00:00",
    " 2025-03-03 10:00:00",
    "2025-03-03",
]
MALFORMED_JSON = [
    "",
    "null",
    "[{}]",
    "timeout",
    '{"transaction_id": "t1"',
    '{"transaction_id": "t1"} x',
    "{'a': 1}",
    "{}",
]

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTION_SCHEMA,
    "cached_payloads": schemas.CACHE_WRITE_SCHEMA,
    "ready_notices": schemas.NOTICE_SCHEMA,
    "sealed_messages": schemas.ENCRYPTED_MESSAGE_SCHEMA,
    "feedback_labels": schemas.FEEDBACK_SCHEMA,
    "feature_log": schemas.FEATURE_LOG_SCHEMA,
    "labelled_history": schemas.to_ddl_schema(schemas.HISTORY_COLUMNS),
    "card_dataset": schemas.to_ddl_schema(schemas.CARD_COLUMNS),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "feedback_edits": (
        "edit_id bigint, transaction_id string, edit_kind string, amount double, confirmed_fraud int, "
        "edited_at timestamp, remark string"
    ),
    "ip_blocklist": "ip_address string, ring_name string",
    "tree_models": (
        "model_version bigint, active_from timestamp, amount_median double, amount_iqr double, threshold double, "
        "model_json string"
    ),
}


def random_model_json(
    rng: random.Random,
    num_trees: int = 4,
    max_depth: int = 4,
    num_features: int = len(FEATURES),
) -> str:
    """Return model JSON for an ensemble of random unbalanced trees that may split on a feature repeatedly."""

    def build_tree() -> dict:
        field_names = [
            "left_children",
            "right_children",
            "split_indices",
            "split_conditions",
            "default_left",
            "sum_hessian",
        ]
        nodes, pending = [], [(0, 1024.0)]
        while len(nodes) < len(pending):
            depth, cover = pending[len(nodes)]
            if depth == max_depth or (depth > 1 and rng.random() < 0.2):
                nodes.append((-1, -1, 0, rng.uniform(-1, 1), 0, cover))
            else:
                left_child = len(pending)
                left_cover = cover * rng.randrange(1, 16) / 16
                pending += [(depth + 1, left_cover), (depth + 1, cover - left_cover)]
                nodes.append(
                    (
                        left_child,
                        left_child + 1,
                        rng.randrange(num_features),
                        rng.randrange(-2, 12) / 4,
                        rng.randrange(2),
                        cover,
                    )
                )
        return dict(zip(field_names, zip(*nodes)))

    booster = {"model": {"trees": [build_tree() for _ in range(num_trees)]}}
    return json.dumps(
        {
            "learner": {
                "gradient_booster": booster,
                "learner_model_param": {"base_score": "[4E-1]"},
            }
        }
    )


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.pick = self.rng.choice

    def positions(self, count: int) -> list[int]:
        return sorted(self.rng.sample(range(-50, 10 * count), count))

    def key(self, hot_value, regular_values: list, edge_cases: list):
        return self.pick(
            self.rng.choices([[hot_value], regular_values, edge_cases], [33, 60, 7])[0]
        )

    def amount(self) -> float | None:
        return self.key(
            self.pick(AMOUNTS), [round(self.rng.uniform(1, 120), 2)], NON_FINITE_VALUES
        )

    def user(self) -> int | None:
        return self.key(2**40, list(range(-2, 25)), [None])

    def transaction_id(self, cardinality: int = 300) -> str | None:
        return self.key(
            "t1",
            [f"t{number}" for number in range(cardinality)],
            [None, "", "T1", "t1 ", 'é,"😀"\\', "\uffff"],
        )

    def clock(self, index: int, step_seconds: int) -> datetime:
        return at(
            seconds=(index // 4) * 4 * step_seconds
            + self.pick([0, 0, 0, 10, 9.999999, -20, -400, -30 * step_seconds])
        )

    def time_text(self, timestamp: datetime) -> str | None:
        formats = ["%Y-%m-%dT%H:%M:%S.%f", "%m/%d/%Y %H:%M:%S"]
        return self.key(
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            [timestamp.strftime(fmt) for fmt in formats],
            MALFORMED_TIMESTAMPS,
        )

    def payment(self, arrived_at: datetime) -> dict:
        delay = self.key(
            0,
            [1, 5, 10, 59.999999, 60, 60.000001, -30, 120, 3600],
            [3660, 86_400, -7200],
        )
        lat, lon = self.key(
            (40.0, -100.0),
            [(40.5, -99.0), (51.5, -0.1), (-39.8, 81.4)],
            [(None, 1.0), (math.nan, 2.0)],
        )
        user_id = self.user()
        return {
            "transaction_id": self.transaction_id(),
            "user_id": user_id,
            "amount": self.amount(),
            "event_time": self.rng.choices(
                [arrived_at - timedelta(seconds=delay), None], [20, 1]
            )[0],
            "lat": lat,
            "lon": lon,
            "ip_address": self.key(
                f"192.0.2.{(user_id or 0) // 7}",
                [f"10.0.0.{user_id}"],
                [None, "", "192.0.2.1\n"],
            ),
            "device_id": self.key(
                f"10.0.0.{(user_id or 0) // 2}", [f"d{user_id}"], [None, ""]
            ),
            "merchant_id": self.key(
                "M_012",
                ["M_009", "M_010", "M_100", "M_101"],
                [None, "MX00", "m_001", " M_001"],
            ),
        }

    def card_transactions(self):
        for index, seq in enumerate(self.positions(600)):
            arrived_at = self.clock(index % 150, 5) + timedelta(
                hours=(0, 1, 23, 25)[index // 150]
            )
            yield {"seq": seq, "arrived_at": arrived_at, **self.payment(arrived_at)}

    def cached_payloads(self):
        for index, seq in enumerate(self.positions(200)):
            stored_at = self.clock(index, 25)
            fields = self.payment(stored_at)
            fields["timestamp"] = self.time_text(fields.pop("event_time") or stored_at)
            fields = {
                name: value
                for name, value in fields.items()
                if not isinstance(value, float) or math.isfinite(value)
            }
            type_mismatches = [
                {"user_id": "7"},
                {"user_id": 7.5},
                {"amount": "12"},
                {"amount": {"x": 1}},
                {"user_id": 2**70},
            ]
            fields |= self.key(
                {"V3": 1, "v4": 2.5},
                [{}, {"tx_count_1h": 2**40, "nested": {"amount": 1}}],
                type_mismatches,
            )
            payload = self.key(
                json.dumps(fields),
                [json.dumps(fields, ensure_ascii=False, indent=1)],
                MALFORMED_JSON,
            )
            yield seq, f"tx:{self.transaction_id(8)}", payload, stored_at

    def ready_notices(self):
        for index, seq in enumerate(self.positions(250)):
            notice = json.dumps(
                {"transaction_id": self.transaction_id(9), "ready": True}
            )
            yield seq, self.key(notice, [notice], [None, *MALFORMED_JSON]), self.clock(
                index, 20
            )

    def sealed_messages(self):
        return [
            (1, None, None, at()),
            (2, "7", "", at()),
            (3, "7", '{"transaction_id": "t1"}', at()),
        ]

    def labelled_history(self):
        for row_no in self.positions(400):
            timestamp = self.key(
                at(hours=3),
                [
                    at(
                        hours=self.pick([0, 1, 24, 143]),
                        minutes=self.pick(range(0, 61, 15)),
                    )
                ],
                [at(-1e6)],
            )
            terminal_id = self.key(1, list(range(2, 9)), [None])
            label = self.key(1, [0], [None])
            yield row_no, self.transaction_id(), self.user(), self.amount(), terminal_id, self.time_text(
                timestamp
            ), label
        edge_case_ids = ["two\nlines", "two\r\nlines", "a\rb", "#\t", '""', "null"]
        for row_no, (transaction_id, amount) in enumerate(
            zip(edge_case_ids, [10.1, 20.2, -30.3] * 2), start=9000
        ):
            yield row_no, transaction_id, 30, amount, 1, "2025-03-03 00:00:00", 0

    def card_dataset(self):
        for row_no in self.positions(300):
            vector = self.key(
                [1.0] * 28,
                [[float(self.pick([0, 1, 1e6])) for _ in range(3)] + [0.5] * 25],
                [[None] * 28],
            )
            yield row_no, self.key(
                1.5, [row_no / 8], NON_FINITE_VALUES
            ), *vector, self.amount(), self.key(1, [0], [None])

    def upload_lines(self):
        headers = [
            ["transaction_id", "user_id", "amount", "timestamp"],
            [
                "notes",
                "timestamp",
                "terminal_id",
                "amount",
                "user_id",
                "transaction_id",
                "amount",
                "",
                "branch",
            ],
            ["transaction_id", "user_id", "Amount", " timestamp"],
        ]
        for upload_id, (header_index, num_lines) in enumerate(
            [(0, 40), (1, 150), (2, 5), (0, 0), (1, 20)]
        ):
            if upload_id < 4:
                yield upload_id, 0, ",".join(
                    self.pick([name, f'"{name}"']) for name in headers[header_index]
                )
            for line_no in range(1, num_lines + 1):
                record = {
                    "transaction_id": self.transaction_id(),
                    "user_id": self.key("u1", ["u2", "U2", "u2 ", "u3"], [None]),
                    "amount": self.key(
                        self.pick(AMOUNTS),
                        ["12.345", "007", "-0.5"],
                        ["1e3", " 5", "5.", "NaN", "٣"],
                    ),
                    "timestamp": self.time_text(
                        at(minutes=30 * self.rng.randrange(50))
                    ),
                    "notes": self.key(
                        'say "hi", twice', ["plain", " "], ['""', "x," * 9000]
                    ),
                    "terminal_id": self.key("77", ["78"], [None]),
                }
                fields = [
                    "" if record.get(name) is None else str(record[name])
                    for name in headers[header_index]
                ]
                quoted = [
                    (
                        f'"{field.replace('"', '""')}"'
                        if {",", '"'} & set(field)
                        else field
                    )
                    for field in fields
                ]
                yield upload_id, line_no, ",".join(
                    self.key([*quoted, "surplus"], [quoted], [[], quoted[:-2]])
                )

    def feedback_labels(self):
        for index, feedback_id in enumerate(self.positions(160)):
            amount = self.key(50_000.01, [50_000.0, 12.5, 75.0], [math.nan, math.inf])
            score = self.key(
                0.15, [0.1, 0.29, 0.57, 0.69, self.rng.random()], NON_FINITE_VALUES
            )
            snapshot = self.key(
                '{"V1": 2, "amount": 1}',
                ['{"hour_sin": "x", "v2": 1, "V28": -1e-3}'],
                [None, *MALFORMED_JSON],
            )
            scored_at = self.key(
                at(hours=168),
                [at(), at(seconds=-0.000001), at(hours=index)],
                [at(-500)],
            )
            label_fields = (
                self.key(1, [0], [None, 2]),
                scored_at,
                self.key(None, [at(minutes=2)], [at(900)]),
            )
            yield feedback_id, f"t{index}", amount, self.pick(
                [0, 1]
            ), score, snapshot, *label_fields

    def feature_log(self):
        for index, seq in enumerate(self.positions(200)):
            features = [
                self.key(
                    self.rng.randrange(12) / 4,
                    [self.rng.uniform(-1, 3)],
                    NON_FINITE_VALUES,
                )
                for _ in FEATURES
            ]
            yield seq, self.transaction_id(120), *features, self.clock(index, 60)

    def feedback_edits(self):
        for edit_id in self.positions(400):
            transaction_id = self.key(
                "t1", [f"t{number}" for number in range(130, 190)], [None, ""]
            )
            edit_kind = self.key(
                "add", ["insert", "set", "delete", "confirm"], [None, "SET"]
            )
            edit = (
                edit_id,
                transaction_id,
                edit_kind,
                self.amount(),
                self.key(1, [0], [None, 2]),
                at(minutes=self.pick(range(5))),
                None,
            )
            yield from [edit] * self.pick([1, 1, 2])

    def ip_blocklist(self):
        return [
            ("192.0.2.1", "b"),
            ("192.0.2.1", "B"),
            ("192.0.2.1", "b"),
            ("10.0.0.3", None),
            ("", "e"),
            (None, "n"),
        ]

    def tree_models(self):
        versions = [
            (7, at(hours=1), 0.0),
            (3, at(hours=1), 2.0),
            (5, at(hours=2), 50.0),
            (1, at(minutes=20), 1.0),
        ]
        return [
            (version, active_from, 1.0, iqr, 0.1 * version, random_model_json(self.rng))
            for version, active_from, iqr in versions
        ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(getattr(generator, name)())
        generator.rng.shuffle(rows)
        write_table(data_dir, name, rows, schema)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table empty, except for a single model in ``tree_models``."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(
            data_dir,
            name,
            _EdgeCaseGenerator(0).tree_models()[:1] if name == "tree_models" else [],
            schema,
        )
    return str(data_dir)
