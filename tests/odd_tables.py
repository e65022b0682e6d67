"""Generate small input tables of edge cases. All data, including malformed text, is synthetic.

Values are drawn from small pools so that keys, timestamps and addresses collide frequently.
Fields that allow null or empty values often contain them.
"""

from __future__ import annotations

import base64
import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from slipway.catalog import DEFAULT_CATALOG, FormLabel
from tests.support import Record, line, to_wire, order

_EMAILS = [
    None,
    "",
    "no-at-sign",
    "Ada Marsh",
    " Ada@Example.org ",
    "a@b",
    "a b@c.d",
    "a@b@c.d",
]
_EMAILS += ["desk@example.org"] * 8 + [
    f"{name}@example.org" for name in ("ada", *"bcdefghijklmn")
]
_NAMES = [None, "", " Ada", "Ada", "Adda", "ADA", "Anja", "Анна", "Ån🙂a"]
_ANSWERS = [
    *_NAMES,
    "New",
    "Renewal",
    "\u00a0 555 \t",
    " ",
    'a,"b"\r\nc',
    "007",
    "tp-7",
    "TP 7",
    "none",
]
_ANSWERS += [
    "3/7/2015",
    "2/30/2015",
    " 2015-07-01",
    "July 2, 2015",
    "july 2, 2015",
    "2024-01-01",
]
_LABELS = [
    value
    for name, value in vars(FormLabel).items()
    if name.isupper() and isinstance(value, str)
]
_LABELS += [
    *FormLabel.CHILDREN,
    *FormLabel.PRIMARY_NAMES,
    DEFAULT_CATALOG.photo_label,
    None,
    "home phone",
    FormLabel.RENEWAL,
]
_PRODUCTS = [
    None,
    "",
    "Cap",
    " cap ",
    "2023 Cap",
    "Family Membership",
    "2023 Junior Membership",
]
_PRODUCTS += [
    "Partner Membership",
    "family membership",
    "Family Membership ",
    "Member Book",
]
_PRODUCTS += [
    "Shoreline",
    "Water-Row A",
    "Water-Row G",
    "2023 Water-Row B",
    "2023 Moorings",
]
_PRODUCTS += ["MOORINGS shoreline", "Mooring Services", "2023 mooring services"]
_AMOUNTS = [
    None,
    "",
    "12,50",
    "0",
    "0.00",
    "10",
    "10.00",
    "20.00",
    "20.00",
    "7.5",
    "-5.25",
    "1.005",
]
_CLOCK_TIMES = [
    None,
    "noon",
    "12:00am",
    "9:00am",
    "9:30am",
    "10:00am",
    "12:00pm",
    "12:30pm",
    "1:00pm",
    "11:59pm",
]
_APPOINTMENT_TYPES = [
    None,
    "",
    "Kayak",
    "Sail: 1",
    "Sail - 1",
    "Été__Race!",
    "All Transactions",
]
_START_TIMES = [
    None,
    "soon",
    "2023-02-30T10:00:00-0400",
    "2022-12-31T23:30:00-0500",
    "2023-03-12T02:30:00",
]
_START_TIMES += ["2023-03-12T09:00:00-0400"] * 6
_ACTIONS = ["scheduled"] * 4 + [
    "changed",
    "rescheduled",
    "canceled",
    "canceled",
    "order.completed",
    "Other",
]
_BOOKING_IDS = ["7"] * 12 + [str(number) for number in range(8, 48)]
# Feed timestamps span the spring daylight saving time transition in New York.
_FEED_START = datetime(2023, 3, 12, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Return all input tables keyed by name. The output is deterministic for a given seed."""
    generator = _RecordGenerator(seed)
    return {
        "order_docs": generator.versions(
            generator.order, 420, "order_id", "modified_on"
        )
        + _make_one_time_members(),
        "order_lines": [generator.flat_line(line_number) for line_number in range(400)],
        "order_hooks": [
            generator.order_hook(delivery_id) for delivery_id in generator.ids(150)
        ],
        "api_pages": [generator.page(page_id) for page_id in generator.ids(90)],
        "payment_docs": generator.versions(
            generator.payment, 300, "payment_id", "modified_on"
        ),
        "balance_txns": generator.versions(generator.transaction, 120, "id"),
        "appointments": generator.versions(
            generator.appointment, 220, "id", "saved_at"
        ),
        "schedule_hooks": [
            generator.schedule_hook(delivery_id) for delivery_id in generator.ids(500)
        ],
        "sheet_rows": [generator.sheet_row(row_id) for row_id in generator.ids(70)],
    }


def _make_one_time_members() -> list[Record]:
    """Build orders for isolated one-time members, since pooled customers are all linked and never lapse."""
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2021, 12, 29),
        datetime(2021, 12, 30),
        datetime(2022, 12, 30),
    ]
    membership = line(
        "Family Membership", (FormLabel.SECONDARY_EMAIL, "Partner@example.net")
    )
    return [
        order(f"once{n}", membership, at=ts, customer_email=f"{n}@example.net")
        for n, ts in enumerate(timestamps)
    ]


class _RecordGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-count, count), count)

    def often(self, value: Any, fallback: Any = None) -> Any:
        return value if self.random() < 0.9 else fallback

    def some(self, factory: Callable[[], Any], max_size: int) -> list[Any] | None:
        return self.often(
            [self.often(factory()) for _ in range(self.randint(0, max_size))]
        )

    def versions(
        self, factory: Callable[[], Record], count: int, *key_columns: str
    ) -> list[Record]:
        """Generate shuffled rows in which rows sharing a key are exact duplicates."""
        generated = [factory() for _ in range(count)]
        unique = list(
            {
                tuple(row[name] for name in key_columns): row for row in generated
            }.values()
        )
        rows = unique + self.choices(unique, k=count // 10) + [unique[0]] * 10
        self.shuffle(rows)
        return rows

    def shop_time(self) -> datetime:
        month, day = self.choice(
            [(1, 1), (3, 12), (3, 12), (3, 12), (12, 29), (12, 31)]
        )
        start = datetime(
            self.choice([2018, 2020, 2021, 2022, 2023, 2023, 2024]), month, day
        )
        return start + self.choice(
            [timedelta(0), timedelta(hours=2.5), timedelta(1), timedelta(1, 0, 1)]
        )

    def feed_time(self) -> datetime:
        return _FEED_START + timedelta(
            minutes=10 * self.randint(0, 25), microseconds=self.often(0, 1)
        )

    def money(self) -> Record | None:
        return self.often({"value": self.choice(_AMOUNTS)})

    def answer(self) -> Record:
        label = self.choice(_LABELS)
        answers_by_label = {
            FormLabel.SECONDARY_EMAIL: _EMAILS,
            FormLabel.RENEWAL: ["New", "Renewal"],
            FormLabel.BOAT_PERMIT: ["tp-7", "TP 7"],
            DEFAULT_CATALOG.photo_label: [DEFAULT_CATALOG.photo_consent, None],
        }
        return {
            "label": label,
            "value": self.choice(
                self.often(answers_by_label.get(label, _ANSWERS), _ANSWERS)
            ),
        }

    def option(self) -> Record:
        return {
            "option_name": self.choice([None, "Row", "Letter"]),
            "value": self.choice(_NAMES),
        }

    def line(self) -> Record:
        return line(
            self.choice(_PRODUCTS),
            id=self.often(f"L{self.randint(350, 520)}"),
            quantity=self.choice([None, 0, 1, 1, 2]),
            unit_price_paid=self.money(),
            customizations=self.some(self.answer, 14),
            variant_options=self.some(self.option, 3),
        )

    def order(self) -> Record:
        number = self.often(self.randint(1, 260), 0)
        document = order(
            str(number % 200),
            order_id=f"o{number}",
            customer_email=self.choice(_EMAILS),
        )
        address = document["billing_address"] | {
            "first_name": self.choice(_NAMES),
            "address1": self.often(
                "1 Quay Road", self.choice([None, "", "2 Quay Road"])
            ),
            "address2": self.often(None, self.choice(["", "Loft"])),
            "postal_code": self.often("00001", self.choice([None, "", "00002"])),
        }
        return document | {
            **{name: self.money() for name in document if name.endswith("total")},
            "created_on": self.shop_time(),
            "modified_on": self.shop_time(),
            "channel": self.choice([None, "web"]),
            "billing_address": self.often(address),
            "line_items": self.some(self.line, 5),
        }

    def flat_line(self, line_number: int) -> Record:
        def to_fuzzed_json(elements: list[Record] | None) -> str | None:
            text = json.dumps(to_wire(elements))
            return self.often(
                text, self.choice([None, "", text[1:-1], text[:-1], f"{text} x", "[1]"])
            )

        item = self.line()
        return item | {
            "id": f"L{line_number}",
            "order_number": str(
                self.choice([0, self.randint(1, 60), self.randint(1, 220)])
            ),
            "created_on": self.shop_time(),
            "modified_on": self.shop_time(),
            "customer_email": self.choice(_EMAILS),
            "unit_price_paid": self.often(Decimal(self.choice(["10.00", "0.05"]))),
            "grand_total": self.often(Decimal(line_number)),
            "customizations": to_fuzzed_json(item["customizations"]),
            "variant_options": to_fuzzed_json(item["variant_options"]),
        }

    def order_hook(self, delivery_id: int) -> Record:
        lines = [
            self.line()
            | {
                "id": f"L{self.randint(390, 480)}",
                "unit_price_paid": {"value": "1.005"},
            }
            for _ in range(self.choice([0, 1, 2, 2, 3, 3]))
        ]
        payload = to_wire(order(str(delivery_id), *lines)) | {
            "createdOn": "2024-03-10T02:30:00.5-05:00"
        }
        if self.random() < 0.5:
            target = self.choice(
                [
                    payload,
                    payload,
                    payload["billingAddress"],
                    payload["subtotal"],
                    *payload["lineItems"],
                ]
            )
            key = self.choice(list(target))
            target[key] = self.choice(
                [None, "two", "x" * 21, "é" * 20, "99999999.995", 2**31, [], True]
            )
            if self.random() < 0.3:
                del target[key]
        body = json.dumps(payload)
        malformed = self.choice(
            [
                None,
                "",
                "null",
                "[]",
                body[:-1],
                f"{body}}}",
                f"{body},{body}",
                "{'a': 1}",
            ]
        )
        return {
            "delivery_id": delivery_id,
            "received_at": self.feed_time(),
            "body": self.often(body, malformed),
        }

    def payment(self) -> Record:
        def generate_charge() -> Record:
            return {
                "amount": self.money(),
                "credit_card_type": self.choice([None, "A", "B"]),
                "provider": self.choice([None, "CARDWAY", "CARDWAY", "PAYLOOM"]),
                "paid_on": self.choice(_START_TIMES),
                "external_transaction_id": self.often(f"c{self.randint(0, 60)}"),
                "processing_fees": self.some(lambda: {"amount": self.money()}, 2),
            }

        return {
            "payment_id": f"p{self.randint(0, 250)}",
            "created_on": self.shop_time(),
            "modified_on": self.shop_time(),
            "sales_order_id": self.often(
                f"o{self.choice([0, self.randint(1, 30), self.randint(1, 300)])}"
            ),
            "customer_email": self.choice(_EMAILS),
            **{
                name: self.money()
                for name in ("total", "total_taxes", "total_net_payment")
            },
            "voided": self.choice([None, False, False, True]),
            "payment_gateway_error": self.choice([None, "", "declined"]),
            "discounts": self.some(lambda: {"amount": self.money()}, 2),
            "payments": self.some(generate_charge, 3),
        }

    def page(self, page_id: int) -> Record:
        feed, list_key, factory = self.choice(
            [("orders", "result", self.order), ("payments", "documents", self.payment)]
        )

        def generate_document() -> Record:
            time_overrides = [
                {"modifiedOn": text}
                for text in (None, "soon", "2024-12-29T23:00:00-05:00")
            ]
            return to_wire(factory()) | self.choice(
                [{}] * 8 + time_overrides + [{"orderId": None}, {"voided": "no"}]
            )

        pagination = {
            "hasNextPage": self.choice([True, True, True, False, None]),
            "nextPageUrl": self.often(f"u{self.randint(0, 14)}"),
        }
        body = json.dumps(
            {
                list_key: self.some(generate_document, 5),
                "pagination": self.often(pagination),
            }
        )
        return {
            "page_id": page_id,
            "feed": self.often(feed, self.choice(["orders", "other"])),
            "fetched_at": self.feed_time(),
            "page_url": self.choice(
                [None, f"u{self.randint(0, 12)}", f"u{self.randint(0, 12)}"]
            ),
            "http_status": self.often(200, self.choice([None, 502])),
            "body": self.often(
                body, self.choice([None, body[:-1], f"[{body}]", f"{body} x"])
            ),
        }

    def transaction(self) -> Record:
        created = 1_704_067_200 + 43_200 * self.randint(-20, 20)
        return {
            "id": f"t{self.randint(0, 200)}",
            "created": created,
            "available_on": created + 86_400 * self.randint(0, 3),
            "description": self.choice(
                [None, "", "Charge for", "Charge for a@b.c", "charge for a@b.c"]
            ),
            "amount": self.choice([-525, 0, 1000, 2000]),
            "fee": self.choice([-3, 0, 750, 1000]),
            "reporting_category": self.choice(["charge"] * 5 + ["refund", "payout"]),
            "txn_type": "any",
            "source_id": self.often(f"c{self.randint(0, 70)}"),
        }

    def appointment(self) -> Record:
        def generate_answer() -> Record:
            return {
                "name": self.choice([None, "Size", "size", "Âge"]),
                "value": self.choice(_ANSWERS),
            }

        return {
            "id": self.choice(_BOOKING_IDS),
            "saved_at": self.choice([_FEED_START, self.feed_time()]),
            "first_name": self.choice(_NAMES),
            "last_name": self.often("Marsh"),
            "email": self.choice(["desk@example.org", self.choice(_EMAILS)]),
            "phone": self.choice([None, "", "555"]),
            "datetime": self.choice(_START_TIMES),
            "date_text": self.choice([None, "March 12"]),
            "start_time": self.choice(_CLOCK_TIMES[:-2]),
            "end_time": self.choice(_CLOCK_TIMES[3:]),
            "type_name": self.choice(_APPOINTMENT_TYPES),
            "price": self.choice(_AMOUNTS),
            "amount_paid": self.choice(_AMOUNTS),
            "paid": self.choice([None, "yes", "no"]),
            "forms": self.some(lambda: {"values": self.some(generate_answer, 4)}, 2),
        }

    def schedule_hook(self, delivery_id: int) -> Record:
        payload = f"action={self.choice(_ACTIONS)}&id={self.often(self.choice(_BOOKING_IDS), '99')}"
        suffixes = [
            "&",
            "&x",
            "&id=7=8",
            "&action=",
            "&n=é",
            "&calendarID=&appointmentTypeID=5\n",
            "&=&xid=1",
        ]
        payload = self.often(
            payload,
            self.choice(["", "id=7", *(payload + suffix for suffix in suffixes)]),
        )
        is_base64 = self.choice([None, False, True])
        body = base64.b64encode(payload.encode()).decode() if is_base64 else payload
        return {
            "delivery_id": delivery_id,
            "received_at": self.feed_time(),
            "is_base64_encoded": is_base64,
            "body": self.often(
                body, self.choice([None, body[:-1], f"{body}\n", "/w==", "===="])
            ),
        }

    def sheet_row(self, row_id: int) -> Record:
        workbook, worksheet, tab_no = self.choice(
            [
                ("waterfront", "Reservations", 3),
                ("waterfront", "Dock List", 4),
                ("lessons", "Sail 1", 1),
                ("lessons", "Waitlist", 20),
                ("notes", "Notes", 9),
            ]
        )
        cells = [
            self.often(self.choice(_BOOKING_IDS)),
            *self.choices(_NAMES, k=self.randint(0, 13)),
        ]
        return {
            "row_id": row_id,
            "workbook": workbook,
            "report_year": self.choice([2022, 2023, 2023]),
            "worksheet": worksheet,
            "tab_no": tab_no,
            "cells": self.often(cells, self.choice([None, []])),
        }
