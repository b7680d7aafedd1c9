"""Random feeds sampled from small pools of edge-case values, so that ties, duplicates and boundary cases are common.

All data here, including the credentials and the malformed JSON, is synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.records import at

EDGE_CASE_BATCH_NUMBERS = [-2, 0, 1, 2, 5, 26, 27, 31, 40, 41, 900]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -0.004,
    -0.005,
    0.005,
    1.005,
    2.675,
    4.115,
    1e-7,
    9e15,
    1e16,
    -1e16,
    math.nan,
    math.inf,
    None,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    None,
    "a  b",
    " ÉCRU crème ",
    "\tx",
    "o'neil-smith",
    "木製 🌿",
    'say "hi"\\',
    "two\nlines\r",
    "Ｚ",
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "none",
    "@x",
    "x@",
    "a@b@c",
    " Shared@Post.test",
    *(f"m{n}@post.test" for n in range(150)),
]
EDGE_CASE_SECRETS = [
    None,
    "plain text",
    "/subscriptions/" + "0a-" * 7,
    "édapi" + "x" * 20 + "é",
    "xdapi" + "x" * 20,
    "dapi" + "x" * 20 + "_",
    "url?SIG=abc",
    "url&sig='",
    "azure_client_secret = <hidden>",
    "AZURE_CLIENT_SECRET=\nvalue",
    'Token = "' + "ab" * 8 + '" and ?sig=1',
]
MALFORMED_LINES = [
    "",
    " \t ",
    "null",
    "[]",
    "7",
    '"a"',
    "{",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
    '[{"a":1}]',
    "{}",
]


class _EdgeCaseSampler(random.Random):
    def mostly(self, typical_value, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.choice(edge_cases) if self.random() < edge_case_rate else typical_value
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Sample a key, skewed towards key 0. Two edge-case keys sort differently by code point and by UTF-16 unit."""
        index = 0 if self.random() < 0.3 else self.randrange(cardinality)
        edge_cases = [
            None,
            "",
            "  ",
            f" {prefix}{index} ",
            f"{prefix.upper()}{index}",
            f"{prefix}🌿",
            f"{prefix}Ｚ",
        ]
        return self.mostly(f"{prefix}{index}", edge_cases)

    def time(self) -> datetime | None:
        timestamp = at(
            days=self.choice([0, 1, 2, 8, 30, 31, 180, 274, 364, 370]),
            minutes=30 * self.randrange(-2, 4),
        )
        epsilon = timedelta(microseconds=1)
        return self.mostly(
            timestamp,
            [
                None,
                timestamp + epsilon,
                timestamp - epsilon,
                datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
            ],
            0.3,
        )

    def amount(self) -> float | None:
        return self.mostly(
            self.choice([5.0, 10.0, 19.99, 250.0, 490.0]), EDGE_CASE_AMOUNTS
        )

    def text(self, *typical_values: str) -> str | None:
        return self.mostly(self.choice(typical_values), EDGE_CASE_TEXTS)


def _generate_feed_records(sampler: _EdgeCaseSampler) -> dict[str, list[dict]]:
    customers = [
        {
            "customer_id": sampler.key("c", 60),
            "first_name": sampler.text("Ida"),
            "last_name": sampler.text("Venn"),
            "email": sampler.mostly(
                sampler.choice(EDGE_CASE_EMAILS), EDGE_CASE_EMAILS[:7], 0.4
            ),
            "city": sampler.text("Elmby"),
            "state": sampler.text("ne"),
            "region": sampler.text("North", "South", "Unassigned"),
            "created_at": sampler.time(),
            "updated_at": sampler.time(),
        }
        for _ in range(200)
    ]
    products = [
        {
            "product_id": sampler.key("p", 25),
            "product_name": sampler.text("oak tray", "STEEL RAKE"),
            "category": sampler.text("kitchen", "GARDEN"),
            "subcategory": sampler.text("tools"),
            "unit_price": sampler.amount(),
            "active": sampler.text("true", " Y", "0", "Inactive", "yes\t"),
            "created_at": sampler.time(),
            "updated_at": sampler.time(),
        }
        for _ in range(120)
    ]
    orders = [
        {
            "order_id": sampler.key("o", 300),
            "customer_id": sampler.key("c", 70),
            "order_timestamp": sampler.time(),
            "status": sampler.text("PROCESSING", "shipped", " Delivered ", "cancelled"),
            "payment_method": sampler.text("card", " CARD", "cash"),
            "order_total": sampler.amount(),
        }
        for _ in range(800)
    ]
    items = [
        {
            "order_item_id": sampler.key("i", 1500),
            "order_id": sampler.key("o", 310),
            "product_id": sampler.key("p", 28),
            "quantity": sampler.mostly(sampler.randint(1, 3), [None, 0, -1, 2**31 - 1]),
            "unit_price": sampler.amount(),
            "line_total": sampler.amount(),
        }
        for _ in range(2500)
    ]
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": items,
    }


def _to_json_line(sampler: _EdgeCaseSampler, record: dict) -> str:
    fields = {}
    for name, value in record.items():
        if isinstance(value, datetime):
            value = sampler.mostly(
                value.isoformat(),
                ["2025-02-30T10:00:00Z", "2025-01-01", "2025-03-04T05:06:07"],
            )
        elif isinstance(value, float) and not math.isfinite(value):
            value = str(value)
        value = sampler.mostly(
            value, [True, 2**31, "$-1.50", "7", "", {"order_id": [1]}, 1.5], 0.03
        )
        fields[
            sampler.mostly(name, [name.upper(), name.title(), "extra", "a,b", ""], 0.03)
        ] = value
    separators = sampler.choice([(",", ":"), (" , ", " : ")])
    line = json.dumps(
        fields, ensure_ascii=sampler.random() < 0.5, separators=separators
    )
    return sampler.mostly(
        line,
        [*MALFORMED_LINES, line[:-1], line[: len(line) // 2], f" {line} ", f"{line}}}"],
        0.05,
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate keyword arguments for ``write_exports``. Batches land a week apart, some one microsecond late."""
    sampler = _EdgeCaseSampler(seed)
    landing_times = {
        batch: at(weeks=week, microseconds=week % 4 == 3)
        for week, batch in enumerate(EDGE_CASE_BATCH_NUMBERS)
    }

    def add_ingestion_metadata(records: list[dict]) -> list[dict]:
        ids = sampler.sample(range(-(10**6), 10**6), len(records))
        batches = sampler.choices(EDGE_CASE_BATCH_NUMBERS, k=len(records))
        return [
            {
                **record,
                "record_id": record_id,
                "batch_no": batch,
                "landed_at": landing_times[batch],
            }
            for record, record_id, batch in zip(records, ids, batches, strict=True)
        ]

    lines = [
        {"entity": entity, "line": _to_json_line(sampler, record)}
        for entity, records in _generate_feed_records(sampler).items()
        for record in records
    ]
    lines += [
        {"entity": name, "line": json.dumps({"debug": text})}
        for text in EDGE_CASE_SECRETS
        for name in ("products", "x")
    ]
    return {
        **{
            name: add_ingestion_metadata(records)
            for name, records in _generate_feed_records(sampler).items()
        },
        "lines": add_ingestion_metadata(lines),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(EDGE_CASE_SECRETS)
        ],
    }
