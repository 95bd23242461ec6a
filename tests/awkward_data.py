"""A small synthetic dataset covering the edge cases that the table schemas allow.

Timestamps fall on and around every boundary, including before the epoch. IDs contain colons and collide
in state store keys, one user has a third of the rows, bids tie, traces have cycles, and records are duplicated.
"""

from __future__ import annotations

import random
from decimal import Decimal

from bidloom.functions.clock import DAY_MS, HOUR_MS
from bidloom.outcomes import OUTCOMES
from tests.builders import make_imp

USERS = ["anonymous"] * 4 + ["", "u", "U", "u ", "u:c", "ü|1", "😀", "￮"]
CATEGORIES = ["A", "A-1", "a", "B:local", "", "Ü", "C", "D"]
CAMPAIGNS = ["c", "c:c", "C", "", *(f"c{number}" for number in range(12))]
DOMAINS = ["one.example", "ONE.example", "two.example", "three.example"]
SIZES = [(300, 250), (300, 250), (250, 300), (728, 90)]


class _EdgeCaseGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def time(self) -> int:
        base_ms = (
            self.one(-1, 0, 1, 3) * DAY_MS
            + self.one(0, 1, 2) * HOUR_MS
            + self.one(-10_000, 0, 10_000)
        )
        return base_ms + self.one(0, 1_000, 2_000, 4_000) + self.one(-1, 0, 0, 1)

    def some(self, values: list) -> list | None:
        return self.one(None, [], self.choices(values, k=2), self.choices(values, k=9))

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def inventory(self) -> dict:
        bids = ("0", "-1", "1.1", "2.5", "2.5", "2.5", "3.3333")
        caps = (1, 1, *(1, 2, 3, 4, -1, 0) * 3)
        return {
            "advertisers": [
                (f"a{i}", 'Name, "quoted"', domain) for i, domain in enumerate(DOMAINS)
            ],
            "campaigns": [
                (
                    name,
                    f"a{i % 4}",
                    self.choice(CATEGORIES),
                    Decimal(self.choice(bids)),
                    caps[i],
                    i % 7 != 6,
                )
                for i, name in enumerate(CAMPAIGNS)
            ],
            "creatives": [
                (
                    f"v{i}",
                    self.choice(CAMPAIGNS[:-1]),
                    *self.choice(SIZES),
                    self.one("", "HTTP://x", 'https://"x"\n'),
                )
                for i in range(40)
            ],
        }

    def upload(
        self, upload_id: int, file_name: str, column_values: dict[str, tuple]
    ) -> list[tuple]:
        header = self.sample(
            [*column_values, "remark"], len(column_values) + self.one(1, 1, 1, 1, 1, 0)
        )
        lines = [self.one("", "\t", "  "), ",".join(header)]
        for _ in range(self.one(0, 2, 3, 4)):
            row = {name: self.choice(values) for name, values in column_values.items()}
            row["domain"] = f"{row['id']}.example"
            lines.append(
                ",".join(row.get(name, '"x') for name in header)
                + self.choice([""] * 20 + [","])
            )
        return [(upload_id, file_name, i + 1, line) for i, line in enumerate(lines)]

    def inventory_lines(self) -> list[tuple]:
        advertisers = [f"a{i}" for i in range(7)]
        campaigns = [f"c{i}" for i in range(30)]
        prices = ("1.00005", "-2.00005", ".5", "7.", "25e-1", "0.00004")
        files = {
            "advertisers.csv": {
                "id": advertisers,
                "name": ("", " n "),
                "domain": ("",),
            },
            "campaigns.csv": {
                "id": campaigns,
                "advertiser_id": [*advertisers * 3, "missing"],
                "category": CATEGORIES,
                "bid_price": (*prices * 6, "999999.99995", " 1", "NaN"),
                "frequency_cap": ("+2", "0", "-1", "007") * 8
                + ("2147483648", "2.0", ""),
                "active": ("true", "TRUE", "tRue", "yes", " true"),
            },
            "creatives.csv": {
                "id": [f"v{i}" for i in range(30, 120)],
                "campaign_id": campaigns,
                "width": ("300",) * 20 + ("300px",),
                "height": ("250",),
                "markup": ("", '"<b>"'),
            },
            "Campaigns.csv": {"id": campaigns},
        }
        lines = [
            line
            for upload_id in range(30)
            for file in files.items()
            for line in self.upload(upload_id, *file)
        ]
        return [*lines, (99, "campaigns.csv", 1, " ")]

    def bid_request(self, record_id: int) -> dict:
        imps = [
            make_imp(
                *self.one(*SIZES * 3, (1, 1)),
                bidfloor=self.one(None, None, -2.0, 0.0, 1.1, 1.25, 2.5, 5.0),
                secure=self.one(None, 0, 1, 2),
                tagid=self.one(None, "top"),
            )
            for _ in range(self.one(0, 1, 1, 1, 1, 1, 2))
        ]
        return {
            "record_id": record_id,
            "ts_millis": self.time(),
            "id": f"r{self.randrange(300)}",
            "imp": imps,
            "site": self.one(None, {"id": "s"}, {"id": "S"}),
            "device": self.one(None, {"devicetype": 2}, {"geo": {"country": "XA"}}),
            "usr": self.one(
                None,
                *[
                    {
                        "id": self.one(*USERS, None),
                        "buyeruid": self.one(*[None] * 30, "", "u"),
                    }
                ]
                * 9,
            ),
            "bcat": self.some(CATEGORIES),
            "badv": self.some([*DOMAINS, "A"]),
            "enrich_ok": self.one(False, None, *[True] * 8),
        }

    def state_entries(self) -> list[tuple]:
        values = (
            "1",
            "2",
            "+3",
            "004",
            "0",
            "-1",
            " 5",
            "5\n",
            "1.0",
            "٥",
            "2147483647",
            "2147483648",
            "",
            None,
        )
        expiries = (
            None,
            -DAY_MS + 1_999,
            -DAY_MS + 2_000,
            2_000,
            1_740_961_799_999,
            1_740_961_800_000,
        )
        scores = (-1.0, 0.0, 1e4, 1_740_958_200_000.0, 1_740_958_200_000.5)
        members = [
            "no colon",
            *(f"{self.choice(CAMPAIGNS)}:{category}" for category in CATEGORIES),
        ]
        keys = {
            f"freq:{self.choice(USERS)}:{self.choice(CAMPAIGNS)}" for _ in range(120)
        } - {"freq:u:c:c"}
        keys |= {f"winhistory:{user}" for user in USERS} | {
            "freq:",
            "freq:u",
            "FREQ:u:c",
            "Winhistory:u",
        }
        entries = [("freq:u:c:c", "9", None, None)]
        for key in sorted(keys):
            sampled_members = self.sample(members, self.one(0, 3, 4))
            wins = [
                {"member": member, "score": self.choice(scores)}
                for member in sampled_members
            ]
            entries.append(
                (
                    key,
                    self.choice(values),
                    self.choice(expiries),
                    self.one(None, wins, wins, wins),
                )
            )
        return entries

    def events(self) -> dict:
        impressions, results = [], []
        for record_id in self.sample(range(-50, 550), 600):
            event_ms = self.time()
            user = self.choice(USERS)
            campaign = self.one(*CAMPAIGNS, "c", "c", "c:c", "gone")
            arrival_ms = event_ms + self.one(
                0, 0, 0, -1_000, 3_000, 5_000, 12_000, DAY_MS
            )
            imp_fields = (
                user,
                campaign,
                f"v{self.randrange(45)}",
                self.choice(CATEGORIES),
                self.one(0.0, 1.1, 2.5),
            )
            impressions.append(
                (record_id, arrival_ms - arrival_ms % 1_000, *imp_fields, event_ms)
            )
            funnel = self.one(
                [9, 5, 5, 2],
                [9, 5, 5, 2],
                [4, 4, 0, 0],
                [0, 0, 0, 0],
                [3, 4, 1, 1],
                [2, -1, -1, -1],
            )
            request_fields = (
                f"r{record_id % 99}",
                user,
                "1",
                event_ms - self.one(0, 1, -1, 1_000, 1_001),
            )
            winner = (self.one(campaign, campaign, None), self.one(2.5, 1.1, None))
            outcome = self.one(*OUTCOMES, *["FILLED"] * 6, "filled")
            results.append(
                (record_id, arrival_ms, *request_fields, outcome, *winner, *funnel)
            )
        return {
            "impressions": self.with_copies(impressions),
            "auction_results": self.with_copies(results),
        }

    def span(self, trace_id: str, span_id: int, parent: int | None) -> tuple:
        name = self.one(
            "request",
            "request",
            "lookup.client",
            "lookup.client",
            "lookup.client",
            "rule/floor",
        )
        start = self.one(-DAY_MS * 1_000, 0, 0, 0) + self.randrange(-8, 8) * 20_000
        duration = self.one(
            -5, 0, 1_000, 1_001, 5_000, 5_000, 15_000, 30_001, 70_000, 600_000
        )
        outcome = self.one(None, "ok", "Error", *["timeout", "error"] * 5)
        service = self.one("bidder", "frequency")
        candidates = self.one(None, 3, 8)
        return (
            trace_id,
            span_id,
            parent,
            service,
            name,
            start,
            duration,
            outcome,
            None,
            None,
            candidates,
        )

    def trace_spans(self) -> list[tuple]:
        randomized = [
            self.span(f"t{trace}", i, self.one(None, *range(-1, 6)))
            for trace in range(20)
            for i in range(6)
        ]
        deep = [self.span("deep", i, i - 1 if i else None) for i in range(40)]
        wide = [self.span("wide", i, 0 if i else None) for i in range(80)]
        cyclic = [self.span("ring", i, (i + 1) % 9) for i in range(9)]
        names = ["even", "even", "lookup.server"]
        flat = [
            ("flat", i, None, "bidder", name, 0, 2_000, None, None, None, i)
            for i, name in enumerate(names)
        ]
        return self.with_copies(randomized + deep + wide + cyclic + flat)

    def metric_samples(self) -> list[tuple]:
        histogram = "lookup_duration_seconds_bucket"
        bounds = ("1.0E-4", "0.0001", "0.5", "+Inf", "x", None)
        series = [
            (histogram, tag, None, le) for tag in (None, "timeout") for le in bounds
        ]
        series += [
            (histogram, "error", None, "+Inf"),
            ("memory_used_bytes", "old", "nonheap", None),
        ]
        gauges = ("snapshot_size", "snapshot_age_seconds", "memory_used_bytes")
        for metric in (
            "candidates_surviving_sum",
            "candidates_surviving_count",
            *gauges,
        ):
            series += [(metric, tag, "heap", None) for tag in (None, "floor")]
        offsets = (-60_000, -5_000, 0, 55_000)
        timestamps = [
            hour * HOUR_MS + offset + jitter
            for hour in (0, 3)
            for offset in offsets
            for jitter in (0, 1)
        ]
        values = (None, float("nan"), 0.0, 4.0, 4.0, 10.5, 64.0, 100.0)
        return self.with_copies(
            [
                (instance, "bidder", *labels, timestamp, self.choice(values))
                for instance in ("one", "One")
                for labels in series
                for timestamp in self.sample(timestamps, 10)
            ]
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    return {
        **generator.inventory(),
        **generator.events(),
        "inventory_lines": generator.inventory_lines(),
        "bid_requests": [
            generator.bid_request(record_id) for record_id in range(-20, 480)
        ],
        "state_entries": generator.state_entries(),
        "trace_spans": generator.trace_spans(),
        "metric_samples": generator.metric_samples(),
    }
