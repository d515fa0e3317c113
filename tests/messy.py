"""Generate a small synthetic warehouse of dirty but schema-valid data.

Values are drawn from small ranges, so key collisions are frequent. The data includes nulls in every
nullable column, duplicate rows, dates on reporting period boundaries and slightly malformed codes.
Keys are skewed: one person, one organization and one agent account for a third of their tables.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from covermill.functions.license_codes import CODE_TO_CLASS, LEGACY_TABLES
from tests import builders as make

_EDGE_DAYS = [
    date(1, 1, 1),
    date(1997, 12, 31),
    date(1998, 1, 1),
    date(1998, 12, 31),
    date(1999, 1, 1),
    date(1999, 1, 2),
    date(1999, 2, 1),
    date(1999, 3, 1),
    date(2000, 2, 29),
    date(2000, 3, 1),
    date(2000, 8, 31),
    date(2000, 11, 30),
    date(2000, 12, 1),
    date(2001, 1, 1),
    date(2001, 1, 2),
]
_BAD_MONTH_IDS = [0, -1, 199902, 19990215, 19991301, 20000230, 2147483647]
_LOAD_TIMES = [datetime(year, 1, 1, tzinfo=UTC) for year in (1970, 1999, 2000, 2001)]
_LOAD_DELAYS = [
    sign * timedelta(hours=hours, microseconds=micros)
    for sign in (1, -1)
    for hours in (0, 24)
    for micros in (0, 1)
]
REMARKS = [
    "",
    " ",
    ' "quoted", ',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "\\N",
    "é確😀",
    "\x00",
]
_MALFORMED_DATES = [
    "19970231",
    "00000101",
    "1996041",
    " 19930412",
    "19930412\n",
    "١٩٩٣٠٤١٢",
    "  ",
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {**_claim_tables(rng), **_licensing_tables(rng)}
    return {
        **tables,
        "enrollment_changes": _enrollment_changes(rng, tables["member_months"]),
    }


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def day(self) -> date:
        return self.one(
            self.choice(_EDGE_DAYS), date(1998, 6, 1) + timedelta(self.randrange(900))
        )

    def money(self) -> Decimal:
        return (
            Decimal(
                self.mostly(self.randrange(1, 50_000), 0, 1, -2_505, 10_000, 10**12)
            )
            / 100
        )

    def load_time(self, claim_id: int) -> datetime:
        return _LOAD_TIMES[claim_id % len(_LOAD_TIMES)] + self.choice(_LOAD_DELAYS)

    def population(self) -> str:
        return self.mostly("POP1", "POP2", "pop1", "", "A/B %20=")

    def source(self) -> str:
        return self.mostly(
            self.one("SRC0", "SRC0", "SRC1"), "SRC2", "SRC2", "SRC3", "SRC0 "
        )

    def spoil(
        self, rows: list[dict], *required_cols: str, repeats: bool = True
    ) -> list[dict]:
        """Inject nulls outside ``required_cols``, optionally duplicate some rows, and shuffle."""
        rows = [
            {
                k: None if k not in required_cols and self.random() < 0.03 else v
                for k, v in row.items()
            }
            for row in rows
        ]
        if repeats:
            rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _claim_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    member_keys = [
        {
            "population_id": rng.population(),
            "source_description": rng.source(),
            "empi_id": rng.skewed(40),
        }
        for _ in range(900)
    ]

    def generate_claim() -> dict:
        claim_id = rng.randrange(len(member_keys))
        day = rng.day()
        return make.claim(
            claim_id,
            day,
            rng.money(),
            **rng.mostly(member_keys[claim_id], rng.choice(member_keys)),
            form_type=rng.mostly(
                rng.one("I", "P", "Rx", "Rx"), "X", "RX", "p", "P ", ""
            ),
            claim_status=rng.mostly("A", "D", "D", "d", "R", "H"),
            incurred_from_month_id=rng.mostly(
                make.to_month_date_id(day), 20000301, *_BAD_MONTH_IDS
            ),
            paid_date=max(day, date(1997, 1, 1))
            + timedelta(rng.one(-3, 0, 0, 1, 31, 95, 400)),
            total_billed_charge=rng.one(100, rng.money()),
            replaces_claim_id=rng.mostly(
                None, claim_id, claim_id - 1, rng.skewed(1000)
            ),
            loaded_at=rng.load_time(claim_id),
            remark=rng.mostly(None, *REMARKS),
        )

    def generate_claim_line() -> dict:
        claim_id = rng.skewed(len(member_keys))
        return make.line(
            claim_id,
            rng.mostly(rng.randrange(4), -65, -1, 63, 64, 65, 128, 2**31 - 1),
            rng.money(),
            **rng.mostly(member_keys[claim_id], rng.choice(member_keys)),
            service_status=rng.mostly("A", "D", "d", "H"),
            loaded_at=rng.load_time(rng.mostly(claim_id, 3)),
        )

    def generate_enrollment() -> dict:
        day = rng.day()
        return make.enrollment(
            rng.skewed(30),
            day,
            population_id=rng.population(),
            claim_source_description=rng.source(),
            enrollment_source_description=rng.one("FEED_A", "FEED_B"),
            payer_name=rng.mostly(
                rng.one("Alpha", "Beta"), "alpha", "Alpha ", "Élan", ""
            ),
            plan_name=rng.mostly("Basic", "PLAN_X", "plan_x", ""),
            benefit_type=rng.one(
                "MEDICAL", "medical+Pharmacy", "Pharm Only", "PHARMACY", "Eye"
            ),
            month=rng.mostly(day.replace(day=1), day),
            month_date_id=rng.mostly(
                make.to_month_date_id(day), 20000301, *_BAD_MONTH_IDS
            ),
            cms_exclusion_ind=rng.mostly(0, 1, 2),
        )

    def generate_exclusion() -> dict:
        return {
            "empi_id": rng.skewed(40),
            "cms_member_info_type": rng.mostly("CMS_ACO_EXCLUSION_REASON", "OTHER"),
            "effective_period_start_dt_id": make.to_month_date_id(rng.day())
            + rng.mostly(0, 14),
        }

    def generate_utilization() -> dict:
        count_cols = ("acute_count", "acute_days_total", "ed_admit_to_ip_count")
        visit_types = ("accountable_provider", "non_specialist", "specialist")
        return make.utilization_row(
            rng.mostly(rng.one("admission", "encounter"), "Admission", "claim"),
            population_id=rng.population(),
            source_description=rng.source(),
            month_date_id=rng.mostly(make.to_month_date_id(rng.day()), *_BAD_MONTH_IDS),
            member_enrolled_ind=rng.mostly(1, 0, 2),
            acute_days_avg=Decimal(rng.randrange(-20, 200) * 5) / 100,
            **{name: rng.mostly(rng.randrange(9), None) for name in count_cols},
            **{
                f"{name}_visit_count": rng.mostly(rng.randrange(9), None)
                for name in visit_types
            },
        )

    return {
        "claims": rng.spoil([generate_claim() for _ in range(1500)]),
        "claim_lines": rng.spoil([generate_claim_line() for _ in range(2500)]),
        "member_months": rng.spoil([generate_enrollment() for _ in range(2500)]),
        "member_info": rng.spoil([generate_exclusion() for _ in range(40)]),
        "utilization": rng.spoil([generate_utilization() for _ in range(400)], "kind"),
    }


def _enrollment_changes(
    rng: _RandomDataGenerator, member_months: list[dict]
) -> list[dict]:
    def generate_change(change_id: int) -> dict:
        day = rng.mostly(max(rng.day(), date(1997, 1, 1)), date(2001, 4, 1))
        return {
            **rng.choice(member_months[:900]),
            **rng.mostly(
                {}, {"plan_name": "PLAN_X"}, {"benefit_type": "Medical and Pharmacy"}
            ),
            "change_id": change_id,
            "action": rng.mostly(rng.one("upsert", "delete"), "DELETE", "hold"),
            "loaded_at": datetime.combine(day, time(), UTC) + rng.choice(_LOAD_DELAYS),
        }

    return rng.spoil(
        [generate_change(n) for n in range(-5, 1500)], "change_id", repeats=False
    )


def _licensing_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_state_id() -> int:
        return rng.mostly(make.STATE_ID, 1, 2, 99)

    def generate_lookup_number(index: int) -> str:
        return rng.mostly(
            f"K{index}", f"k{index}", f" K{index}", f"é{index}", f"K{index}\t"
        )

    def generate_legacy_code() -> dict:
        code = rng.mostly(rng.choice(list(CODE_TO_CLASS)), "ZZZ", "ba", "BA\t", "", " ")
        start_date = date(1980, 1, 1) + timedelta(30 * rng.randrange(200))
        return make.legacy_code(
            rng.mostly(code, f" {code}  "),
            rng.one(
                "Resident Producer Individual",
                " Ind Adjust - Designate ",
                "Res Individual",
                "Res  A Individual B Individuals",
                "Res\tTabbed Individual",
                "\tRes Producer",
                "Res\x0bProducer\nÉté",
                "No break",
                "Solo",
                " ",
            ),
            cddmn_name=rng.mostly("LIC_TYPE_CD", "lic_type_cd", "OTHER"),
            beg_dte=start_date,
            end_dte=rng.mostly(
                start_date + timedelta(rng.one(-5, 0, 29, 300)), None, date.max
            ),
        )

    def generate_legacy_record() -> dict:
        table = rng.mostly(rng.choice(LEGACY_TABLES), "pa002", "zz002")
        valid_date = f"{date(1993, 1, 1) + timedelta(16 * rng.randrange(20)):%Y%m%d}"
        received_date = rng.mostly(
            valid_date, "00000000", "", "00010101", "15821010", "99991231"
        )
        # Skip adjuster records: a malformed date for a known number fails the backfill by design.
        if table != "pa002":
            received_date = rng.mostly(received_date, *_MALFORMED_DATES)
        return make.record(
            table, generate_lookup_number(rng.randrange(150)), received_date
        )

    def generate_agent(agent_id: int) -> dict:
        return make.agent(
            agent_id,
            npn=f"N{rng.randrange(900)}",
            global_entity_id=rng.mostly(agent_id, rng.randrange(130)),
            oin=generate_lookup_number(rng.skewed(150)),
        )

    def generate_license(license_id: int) -> dict:
        return make.license_row(
            license_id,
            rng.skewed(130),
            rng.randrange(len(classes) + 1),
            jurisdiction_id=generate_state_id(),
            license_status_code=rng.mostly(rng.one("Y", "N"), "y", "X"),
            received_date=rng.mostly(None, date(1995, 5, 5)),
        )

    class_specs = [
        ("PRO", "Prod"),
        ("SLB", "S Lines"),
        ("ADJ", "Adjust"),
        ("ADJ", "Adjust"),
    ] * 2
    class_specs += [
        ("ADX", "adjust"),
        ("SLX", "S Liness"),
        ("tmp", "Lower"),
        (None, None),
    ]
    class_specs += [("TMP", "Temporary"), ("TMP", "Temp Prod"), ("TMP", None)] * 3
    classes = [
        make.license_class(i, *spec, jurisdiction_id=generate_state_id())
        for i, spec in enumerate(class_specs)
    ]
    other_codes = ["st", "XX", "XX", None]
    other_states = [
        {"state_id": i, "state_code": code} for i, code in enumerate(other_codes)
    ]
    aliases = [
        make.alias(
            rng.randrange(140),
            rng.mostly(generate_lookup_number(rng.randrange(160)), None),
        )
        for _ in range(220)
    ]
    return {
        "jurisdictions": [make.STATE, *other_states],
        "license_classes": classes,
        "legacy_codes": rng.spoil([generate_legacy_code() for _ in range(400)]),
        "licenses": rng.spoil(
            [generate_license(i) for i in range(900)], "license_id", repeats=False
        ),
        "agents": rng.spoil(
            [generate_agent(i) for i in range(-2, 120)], "agent_id", repeats=False
        ),
        "identity_aliases": rng.spoil(
            [*aliases, make.alias(0, None), make.alias(0, "K0")]
        ),
        "legacy_records": rng.spoil(
            [generate_legacy_record() for _ in range(700)], "legacy_table"
        ),
    }
